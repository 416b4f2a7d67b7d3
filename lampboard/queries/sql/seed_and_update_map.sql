-- uses: bootstrap_hash_map, distinct_hashes
WITH entries AS (
    SELECT *, 'directory' AS origin FROM bootstrap_hash_map
    UNION ALL BY NAME
    SELECT hash_lookup.*, 'lookup' AS origin
    FROM hash_lookup JOIN distinct_hashes USING (item_hash)
    WHERE item_hash NOT IN (SELECT item_hash FROM bootstrap_hash_map)
)
SELECT item_hash, item_type, item_id, origin,
       row_number() OVER (ORDER BY origin, page_no, pos, row_ord, item_hash) - 1 AS position
FROM entries
