WITH observations AS (
    SELECT item_hash, id AS player_id, fetched_at, max(clear) AS lamp
    FROM api_rankings WHERE id IS NOT NULL AND clear BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT item_hash, player_id, fetched_at,
       max(lamp) OVER (PARTITION BY item_hash, player_id ORDER BY fetched_at
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_lamp,
       lamp AS new_lamp
FROM observations
QUALIFY new_lamp > old_lamp
