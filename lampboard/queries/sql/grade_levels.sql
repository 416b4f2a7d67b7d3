-- uses: reconcile_catalog, manifest_scan
SELECT src_ord, row_ord, table_name AS dan_name, item_type, item_id, level,
       if(regexp_full_match(level, '[+-]?[0-9]{1,18}'), try_cast(level AS BIGINT), NULL) AS dan
FROM reconcile_catalog
WHERE table_name IN (SELECT name FROM manifest_scan WHERE is_dan)
