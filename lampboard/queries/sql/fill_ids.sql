-- uses: merge_catalog, stored_entries
SELECT listing.* REPLACE (coalesce(entry.item_type, listing.item_type) AS item_type,
                          coalesce(entry.item_id, listing.item_id) AS item_id)
FROM merge_catalog AS listing LEFT JOIN stored_entries AS entry USING (item_hash)
