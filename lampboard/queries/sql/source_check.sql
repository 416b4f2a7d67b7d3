-- uses: manifest_scan, directory_scan, remote_table_scan, local_table_scan
WITH mentions AS (
    SELECT if(is_url, 'remote', 'local') AS kind, resolved_path AS source, 'manifest' AS place
    FROM manifest_scan WHERE resolved_path IS NOT NULL
    UNION ALL
    SELECT 'remote', url, 'directory' FROM directory_scan
), sources AS (
    SELECT kind, source, bool_or(place = 'manifest') AS in_manifest,
           bool_or(place = 'directory') AS in_directory
    FROM mentions GROUP BY ALL
), landed AS (
    SELECT 'remote' AS kind, url AS source, row_ord FROM remote_rows
    UNION
    SELECT 'local', path, row_ord FROM local_lines
), scanned AS (
    SELECT 'remote' AS kind, url AS source, row_ord, level, title FROM remote_table_scan
    UNION ALL
    SELECT 'local', path, row_ord, level, title FROM local_table_scan
)
SELECT kind, source,
       CASE WHEN count(landed.row_ord) = 0 THEN 'missing'
            WHEN count(scanned.row_ord) < count(landed.row_ord) THEN 'unreadable'
            WHEN count(level) = 0 OR count(title) = 0 THEN 'incomplete'
            ELSE 'ok' END AS status,
       count(landed.row_ord) AS n_rows,
       count(landed.row_ord) - count(scanned.row_ord) AS n_unreadable,
       in_manifest, in_directory
FROM sources LEFT JOIN landed USING (kind, source) LEFT JOIN scanned USING (kind, source, row_ord)
GROUP BY kind, source, in_manifest, in_directory
