-- uses: merge_catalog
SELECT * FROM merge_catalog WHERE item_type <> '0' AND item_id <> '0' AND item_hash <> '0'
