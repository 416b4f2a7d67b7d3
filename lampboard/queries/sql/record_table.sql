-- uses: collect_rankings
SELECT item_type, item_id, player_id, clear, pg, gr, minbp FROM collect_rankings
