-- uses: reconcile_catalog
SELECT *,
       row_number() OVER (ORDER BY coalesce(item_hash, '') = '', src_ord, row_ord) - 1 AS position
FROM reconcile_catalog
