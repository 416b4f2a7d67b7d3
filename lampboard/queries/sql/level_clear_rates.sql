-- uses: level_table, item_plays
WITH listed AS (
    SELECT * FROM level_table WHERE item_type IS NOT NULL AND item_id IS NOT NULL
)
SELECT CASE grouping(table_name, level) WHEN 0 THEN 'level' WHEN 1 THEN 'table' ELSE 'all' END
           AS scope,
       table_name, level,
       count(DISTINCT (item_type, item_id)) AS n_items,
       count(DISTINCT (item_type, item_id, player_id)) FILTER (player_id IS NOT NULL) AS n_plays,
       count(DISTINCT (item_type, item_id, player_id)) FILTER (passed) AS n_passed,
       count(DISTINCT player_id) AS n_players,
       n_passed / nullif(n_plays, 0) AS pass_rate
FROM listed LEFT JOIN item_plays USING (item_type, item_id)
GROUP BY ROLLUP (table_name, level)
