-- uses: stored_entries
SELECT item_hash, item_type, item_id, row_number() OVER (ORDER BY ord) - 1 AS position
FROM stored_entries
