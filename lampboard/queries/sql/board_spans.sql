-- uses: union_rankings
WITH sizes AS (
    SELECT route, board_type, board_id, fetched_at, count(*) AS n FROM union_rankings GROUP BY ALL
)
SELECT route, board_type, board_id,
       min(fetched_at) AS first_at, arg_min(n, fetched_at) AS first_rows,
       max(fetched_at) AS last_at, arg_max(n, fetched_at) AS last_rows
FROM sizes
GROUP BY ALL
