-- uses: directory_scan, remote_table_scan, source_check
SELECT page_no, pos, scanned.*
FROM directory_scan JOIN remote_table_scan AS scanned USING (url)
WHERE selected AND url IN (SELECT source FROM source_check WHERE kind = 'remote' AND status = 'ok')
