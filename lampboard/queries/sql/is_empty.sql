-- uses: merge_catalog
SELECT src_ord, row_ord, table_name,
       coalesce(item_type, '') IN ('', '0') AS item_type,
       coalesce(item_id, '') IN ('', '0') AS item_id,
       coalesce(item_hash, '') IN ('', '0') AS item_hash,
       coalesce(level, '') IN ('', '0') AS level,
       coalesce(title, '') IN ('', '0') AS title
FROM merge_catalog
