-- uses: record_table, level_table, item_table
WITH findings AS (
    SELECT 'record_without_item' AS finding, item_type, item_id, count(*) AS n
    FROM record_table ANTI JOIN item_table USING (item_type, item_id) GROUP BY ALL
    UNION ALL
    SELECT 'level_without_item', item_type, item_id, count(*)
    FROM level_table ANTI JOIN item_table USING (item_type, item_id) GROUP BY ALL
    UNION ALL
    SELECT 'record_without_player', item_type, item_id, count(*)
    FROM record_table WHERE player_id IS NULL GROUP BY ALL
    UNION ALL
    SELECT 'repeated_record', item_type, item_id, count(player_id) - count(DISTINCT player_id)
    FROM record_table GROUP BY ALL
    UNION ALL
    SELECT 'repeated_level', item_type, item_id, count(*) - count(DISTINCT table_name)
    FROM level_table GROUP BY ALL
    UNION ALL
    SELECT 'hits_above_notes', item_type, item_id, count(*)
    FROM record_table JOIN item_table USING (item_type, item_id)
    WHERE pg + gr > num_notes GROUP BY ALL
)
SELECT * FROM findings WHERE n > 0
