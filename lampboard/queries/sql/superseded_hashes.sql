-- uses: stored_entries
SELECT item_type, item_id,
       arg_max(entry.item_hash, ord) OVER (PARTITION BY item_type, item_id) AS item_hash,
       entry.item_hash AS older_hash,
       row_number() OVER (PARTITION BY item_type, item_id ORDER BY ord) AS revision
FROM stored_entries entry
QUALIFY ord < max(ord) OVER (PARTITION BY item_type, item_id)
