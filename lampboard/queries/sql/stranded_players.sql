-- uses: uncollected_boards, union_rankings, record_table
WITH published AS (
    SELECT DISTINCT item_type, item_id, player_id FROM record_table WHERE player_id IS NOT NULL
), stranded AS (
    SELECT item_type, item_id, player_id
    FROM uncollected_boards JOIN union_rankings USING (route, board_type, board_id, fetched_at)
    WHERE reason IN ('other_hash', 'other_feed') AND player_id IS NOT NULL
    EXCEPT SELECT * FROM published
)
SELECT item_type, item_id, coalesce(n_published, 0) AS n_published, n_stranded
FROM (SELECT item_type, item_id, count(*) AS n_stranded FROM stranded GROUP BY ALL)
LEFT JOIN (SELECT item_type, item_id, count(*) AS n_published FROM published GROUP BY ALL)
    USING (item_type, item_id)
