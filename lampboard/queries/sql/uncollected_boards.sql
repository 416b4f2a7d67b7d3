-- uses: board_spans, route_by_hash, item_list
WITH unused AS (
    SELECT * FROM board_spans ANTI JOIN route_by_hash USING (route, board_type, board_id)
), boards AS (
    SELECT unused.*, if(route = 'api', item_type, board_type) AS item_type,
           if(route = 'api', item_id, board_id) AS item_id
    FROM unused LEFT JOIN hash_lookup ON item_hash = if(route = 'api', board_id, NULL)
)
SELECT boards.route, board_type, board_id, item_type, item_id,
       CASE WHEN item_id IS NULL THEN 'unknown_hash'
            WHEN item_list.route IS NULL THEN 'unlisted'
            WHEN item_list.route = boards.route THEN 'other_hash'
            ELSE 'other_feed' END AS reason,
       last_at AS fetched_at, last_rows AS n_rows
FROM boards LEFT JOIN item_list USING (item_type, item_id)
