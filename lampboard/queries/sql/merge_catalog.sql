-- uses: manifest_scan, remote_table_scan, local_table_scan
WITH listed AS (
    SELECT min(src_ord) OVER (PARTITION BY name) AS first_ord, name, resolved_path, is_url
    FROM manifest_scan
    WHERE name <> '' AND resolved_path IS NOT NULL
    QUALIFY src_ord = max(src_ord) OVER (PARTITION BY name)
), scanned AS (
    SELECT true AS is_url, url AS resolved_path, * EXCLUDE (url) FROM remote_table_scan
    UNION ALL
    SELECT false, * FROM local_table_scan
)
SELECT first_ord AS src_ord, row_ord, name AS table_name,
       item_type, item_id, item_hash, level, title
FROM listed JOIN scanned USING (is_url, resolved_path)
