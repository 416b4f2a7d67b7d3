-- uses: record_table
SELECT item_type, item_id, player_id, count(*) FILTER (clear >= 3) > 0 AS passed
FROM record_table
WHERE item_type IS NOT NULL AND item_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY item_type, item_id, player_id
