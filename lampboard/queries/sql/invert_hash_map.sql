-- uses: stored_entries
SELECT item_type, item_id, arg_max(item_hash, ord) AS item_hash,
       list(item_hash ORDER BY ord)[:-2] AS older_hashes
FROM stored_entries
GROUP BY item_type, item_id
