-- uses: merge_catalog
WITH statements AS (
    SELECT item_hash, item_type, item_id, 'map' AS witness FROM hash_map
    UNION ALL SELECT item_hash, item_type, item_id, 'lookup' FROM hash_lookup
    UNION ALL SELECT item_hash, item_type, item_id, 'catalog' FROM merge_catalog
)
SELECT item_hash, item_type, item_id, count(*) FILTER (witness = 'map') AS n_map,
       count(*) FILTER (witness = 'catalog') AS n_catalog, bool_or(witness = 'lookup') AS in_lookup
FROM statements
WHERE item_hash NOT IN ('', '0', 'nan') AND item_type NOT IN ('', '0', 'nan')
  AND item_id NOT IN ('', '0', 'nan')
GROUP BY item_hash, item_type, item_id
