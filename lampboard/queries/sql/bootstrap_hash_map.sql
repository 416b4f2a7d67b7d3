-- uses: tolerant_scan
SELECT item_hash, item_type,
       first_value(item_id) OVER (
           PARTITION BY item_hash ORDER BY page_no DESC, pos DESC, row_ord DESC) AS item_id,
       page_no, pos, row_ord
FROM tolerant_scan
WHERE tolerant_scan.item_id <> '0' AND item_hash <> '0'
QUALIFY row_number() OVER (PARTITION BY item_hash ORDER BY page_no, pos, row_ord) = 1
