-- uses: item_list, collect_rankings
SELECT *, 'cache' AS origin
FROM cached_rankings
SEMI JOIN completed_items USING (item_type, item_id)
SEMI JOIN item_list USING (item_type, item_id)
UNION ALL
SELECT *, 'feed' FROM collect_rankings ANTI JOIN completed_items USING (item_type, item_id)
