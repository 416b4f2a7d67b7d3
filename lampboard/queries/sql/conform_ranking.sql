SELECT item_hash, id AS player_id, name AS player_name, clear, pg, gr, minbp, notes AS num_notes,
       fetched_at
FROM api_rankings
