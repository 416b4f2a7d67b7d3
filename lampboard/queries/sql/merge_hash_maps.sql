-- uses: stored_entries, map_document_scan
WITH incoming AS (
    SELECT item_hash, arg_max(item_type, doc_ord) AS new_type, arg_max(item_id, doc_ord) AS new_id,
           min(doc_ord) AS first_doc, arg_min(pos, doc_ord) AS first_pos
    FROM map_document_scan
    GROUP BY item_hash
)
SELECT item_hash, coalesce(new_type, kept.item_type) AS item_type,
       coalesce(new_id, kept.item_id) AS item_id,
       CASE WHEN ord IS NULL THEN 'inserted'
            WHEN new_type <> kept.item_type OR new_id <> kept.item_id THEN 'updated'
            ELSE 'unchanged' END AS action,
       row_number() OVER (ORDER BY ord NULLS LAST, first_doc, first_pos) - 1 AS position
FROM stored_entries AS kept FULL JOIN incoming USING (item_hash)
