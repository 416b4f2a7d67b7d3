-- uses: new_hashes
SELECT item_hash, n_listings, item_id IS NOT NULL AS resolved, item_type, item_id
FROM new_hashes LEFT JOIN hash_lookup USING (item_hash)
