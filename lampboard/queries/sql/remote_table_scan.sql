-- uses: payload_fields
SELECT url, row_ord, 'bms' AS item_type, bmsid AS item_id, md5 AS item_hash, level, title
FROM payload_fields
