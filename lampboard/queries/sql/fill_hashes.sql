-- uses: merge_catalog, invert_hash_map
SELECT listing.* REPLACE (coalesce(entry.item_hash, listing.item_hash) AS item_hash)
FROM merge_catalog AS listing LEFT JOIN invert_hash_map AS entry USING (item_type, item_id)
