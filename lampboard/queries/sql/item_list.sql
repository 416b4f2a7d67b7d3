-- uses: reconcile_catalog
SELECT item_type, item_id, item_hash, title,
       if(item_hash NOT IN ('', 'nan'), 'api', 'detail') AS route, src_ord, row_ord
FROM reconcile_catalog
QUALIFY row_number() OVER (
    PARTITION BY item_type, item_id ORDER BY coalesce(item_hash, '') = '', src_ord, row_ord) = 1
