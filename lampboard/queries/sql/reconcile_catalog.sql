-- uses: merge_catalog, update_hash_map
WITH with_ids AS (
    SELECT listing.* REPLACE (coalesce(entry.item_type, listing.item_type) AS item_type,
                              coalesce(entry.item_id, listing.item_id) AS item_id)
    FROM merge_catalog AS listing LEFT JOIN update_hash_map AS entry USING (item_hash)
), last_entries AS (
    SELECT * FROM update_hash_map
    QUALIFY row_number() OVER (
        PARTITION BY item_type, item_id ORDER BY ord DESC, item_hash DESC) = 1
)
SELECT with_ids.* REPLACE (coalesce(last_entries.item_hash, with_ids.item_hash) AS item_hash)
FROM with_ids LEFT JOIN last_entries USING (item_type, item_id)
