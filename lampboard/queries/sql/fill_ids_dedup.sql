-- uses: fill_ids
SELECT item_type, item_id, item_hash, level, title, table_name, src_ord, row_ord
FROM fill_ids
QUALIFY row_number() OVER (PARTITION BY item_type, item_id ORDER BY src_ord, row_ord) = 1
