-- uses: best_records
SELECT item_hash, player_id, score,
       rank() OVER (PARTITION BY item_hash ORDER BY score DESC) AS rank,
       count(*) OVER (PARTITION BY item_hash) AS n_players,
       cume_dist() OVER (PARTITION BY item_hash ORDER BY score) AS percentile,
       min(score) OVER (PARTITION BY item_hash ORDER BY score
                        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - score AS gap
FROM best_records
WHERE score IS NOT NULL
