-- uses: merge_catalog
SELECT src_ord, row_ord, table_name, coalesce(item_type, '') AS item_type,
       coalesce(item_id, '') AS item_id, coalesce(item_hash, '') AS item_hash,
       coalesce(level, '') AS level, coalesce(title, '') AS title
FROM merge_catalog
