-- uses: merge_catalog, reconcile_catalog
SELECT a.table_name, count(*) AS n_rows,
       count(*) FILTER (coalesce(a.item_type, '') IN ('', '0')) AS empty_type,
       count(*) FILTER (coalesce(a.item_id, '') IN ('', '0')) AS empty_id,
       count(*) FILTER (coalesce(a.item_hash, '') IN ('', '0')) AS empty_hash,
       count(*) FILTER (coalesce(a.level, '') IN ('', '0')) AS empty_level,
       count(*) FILTER (coalesce(a.title, '') IN ('', '0')) AS empty_title,
       count(*) FILTER (a.item_type NOT IN ('', '0') AND a.item_id NOT IN ('', '0')
                        AND a.item_hash NOT IN ('', '0')) AS complete_before,
       count(*) FILTER (b.item_type NOT IN ('', '0') AND b.item_id NOT IN ('', '0')
                        AND b.item_hash NOT IN ('', '0')) AS complete_after,
       count(*) FILTER (a.item_type NOT IN ('', '0', b.item_type)
                        OR a.item_id NOT IN ('', '0', b.item_id)
                        OR a.item_hash NOT IN ('', '0', b.item_hash)) AS n_overwritten
FROM merge_catalog AS a JOIN reconcile_catalog AS b USING (src_ord, row_ord)
GROUP BY a.table_name
