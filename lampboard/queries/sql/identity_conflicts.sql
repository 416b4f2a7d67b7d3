-- uses: identity_claims, update_hash_map
SELECT identity_claims.*, is_new IS NOT NULL AS in_force
FROM identity_claims LEFT JOIN update_hash_map USING (item_hash, item_type, item_id)
QUALIFY count(*) OVER (PARTITION BY item_hash) > 1
