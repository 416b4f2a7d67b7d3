-- uses: board_plays
WITH RECURSIVE peeled AS (
    SELECT item_hash, player_id, 0 AS step, false AS settled FROM board_plays
    UNION ALL
    SELECT item_hash, player_id, step + 1, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY player_id) >= 10
                    AND count(*) OVER (PARTITION BY item_hash) >= 20 AS stays
          FROM peeled WHERE NOT settled)
    QUALIFY stays
)
SELECT item_hash, player_id, count(*) OVER (PARTITION BY player_id) AS player_plays,
       count(*) OVER (PARTITION BY item_hash) AS board_plays
FROM peeled
WHERE settled
