-- uses: item_list, conform_detail_feed
SELECT item_type, item_id, id AS player_id, name AS player_name, clear, pg, gr, minbp,
       notes AS num_notes, fetched_at
FROM item_list JOIN api_rankings USING (item_hash)
WHERE route = 'api'
UNION ALL
SELECT conform_detail_feed.*
FROM item_list JOIN conform_detail_feed USING (item_type, item_id)
WHERE route = 'detail'
