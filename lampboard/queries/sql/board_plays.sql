SELECT DISTINCT item_hash, id AS player_id FROM api_rankings WHERE id IS NOT NULL
