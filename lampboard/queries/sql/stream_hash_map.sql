-- uses: stored_entries, remote_table_scan
SELECT item_hash, item_type, item_id, 'stored' AS status FROM stored_entries
UNION ALL
SELECT item_hash, item_type, item_id, if(item_id IS NULL, 'unresolved', 'registered')
FROM (SELECT item_hash FROM remote_table_scan WHERE item_hash <> '0'
      EXCEPT SELECT item_hash FROM hash_map)
LEFT JOIN hash_lookup USING (item_hash)
