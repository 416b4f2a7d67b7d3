-- uses: record_table
SELECT * FROM record_table WHERE player_id IS NOT NULL AND clear >= 3
