-- uses: distinct_hashes
SELECT * FROM distinct_hashes WHERE item_hash NOT IN (SELECT item_hash FROM hash_map)
