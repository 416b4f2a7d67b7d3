-- uses: best_records
WITH quartiles AS (
    SELECT item_hash, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3
    FROM best_records GROUP BY item_hash HAVING count(score) >= 20
)
SELECT item_hash, player_id, score, q1, q3, if(score > q3, 'high', 'low') AS side
FROM best_records JOIN quartiles USING (item_hash)
WHERE score > q3 + 1.5 * (q3 - q1) OR score < q1 - 1.5 * (q3 - q1)
