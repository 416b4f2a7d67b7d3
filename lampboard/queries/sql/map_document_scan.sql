WITH documents AS (
    SELECT doc_ord,
           CASE WHEN NOT json_valid(content) THEN '{}'
                WHEN json_type(content) <> 'OBJECT' THEN '{}'
                ELSE content END AS content
    FROM map_documents
), entries AS (
    SELECT doc_ord, entry.key AS item_hash, entry.value AS pair,
           row_number() OVER (PARTITION BY doc_ord ORDER BY entry.id) - 1 AS place
    FROM documents, json_each(content) AS entry
)
SELECT doc_ord, item_hash, arg_max(pair ->> 0, place) AS item_type,
       arg_max(pair ->> 1, place) AS item_id, min(place) AS pos
FROM entries
WHERE json_array_length(pair) = 2 AND json_type(pair, '$[0]') = 'VARCHAR'
  AND json_type(pair, '$[1]') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
GROUP BY doc_ord, item_hash
