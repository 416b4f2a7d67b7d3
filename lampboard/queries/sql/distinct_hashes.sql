-- uses: merge_catalog
SELECT item_hash, count(*) AS n_listings
FROM merge_catalog
WHERE item_hash <> '0'
GROUP BY item_hash
