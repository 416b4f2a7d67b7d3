-- uses: complete_identity_filter
SELECT item_hash,
       last(item_type ORDER BY src_ord, row_ord) AS item_type,
       last(item_id ORDER BY src_ord, row_ord) AS item_id,
       first(src_ord ORDER BY src_ord, row_ord) AS src_ord,
       first(row_ord ORDER BY src_ord, row_ord) AS row_ord
FROM complete_identity_filter
GROUP BY item_hash
