-- uses: record_table, item_table, player_table, level_table
WITH listed AS (
    SELECT item_type, item_id, list(DISTINCT table_name ORDER BY table_name) AS names
    FROM level_table GROUP BY item_type, item_id
)
SELECT record_table.*, title, num_notes, name, coalesce(names, []) AS table_names,
       if(num_notes >= 1, (2 * pg + gr) / (2 * num_notes), NULL) AS score_rate
FROM record_table
LEFT JOIN item_table USING (item_type, item_id)
LEFT JOIN listed USING (item_type, item_id)
LEFT JOIN player_table USING (player_id)
