-- uses: stored_entries, resolve_new_hashes
SELECT *, false AS is_new FROM stored_entries
UNION ALL
SELECT item_hash, item_type, item_id, (SELECT coalesce(max(ord) + 1, 0) FROM hash_map), true
FROM resolve_new_hashes
WHERE resolved
