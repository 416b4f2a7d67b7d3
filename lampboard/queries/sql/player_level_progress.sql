-- uses: record_table, level_table
WITH lamps AS (
    SELECT item_type, item_id, player_id, max(clear) AS lamp
    FROM record_table WHERE player_id IS NOT NULL AND clear BETWEEN 1 AND 5 GROUP BY ALL
), listed AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, level) AS n_items
    FROM (SELECT DISTINCT * FROM level_table)
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL AND level IS NOT NULL
)
SELECT player_id, table_name, level, n_items,
       count(*) FILTER (lamp = 1) AS n_failed, count(*) FILTER (lamp = 2) AS n_easy,
       count(*) FILTER (lamp = 3) AS n_normal, count(*) FILTER (lamp = 4) AS n_hard,
       count(*) FILTER (lamp = 5) AS n_fullcombo, n_items - count(*) AS n_unplayed
FROM lamps JOIN listed USING (item_type, item_id)
GROUP BY player_id, table_name, level, n_items
