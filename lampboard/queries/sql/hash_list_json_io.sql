-- uses: new_hashes
SELECT item_hash FROM new_hashes
