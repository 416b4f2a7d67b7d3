-- uses: conform_ranking, conform_detail_feed
SELECT 'api' AS route, '' AS board_type, item_hash AS board_id, * EXCLUDE (item_hash)
FROM conform_ranking
UNION ALL
SELECT 'detail', * FROM conform_detail_feed
