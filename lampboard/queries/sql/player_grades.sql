-- uses: record_table, grade_levels
SELECT player_id, dan_name, max(dan) AS dan
FROM record_table JOIN grade_levels USING (item_type, item_id)
WHERE player_id IS NOT NULL AND clear >= 3 AND dan IS NOT NULL
GROUP BY player_id, dan_name
