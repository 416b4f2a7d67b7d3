-- uses: item_table, player_table, record_table, level_table, player_grades
SELECT 'item' AS output, * FROM item_table
UNION ALL BY NAME SELECT 'player' AS output, * FROM player_table
UNION ALL BY NAME SELECT 'record' AS output, * FROM record_table
UNION ALL BY NAME SELECT 'level' AS output, * FROM level_table
UNION ALL BY NAME SELECT 'dan' AS output, * FROM player_grades
