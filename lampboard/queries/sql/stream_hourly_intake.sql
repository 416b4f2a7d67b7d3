WITH copies AS (
    SELECT 'api' AS feed, [item_hash] AS board, id, fetched_at, n
    FROM (SELECT *, count(*) AS n FROM api_rankings GROUP BY ALL)
    UNION ALL
    SELECT 'detail', [item_type, item_id], id, fetched_at, n
    FROM (SELECT *, count(*) AS n FROM detail_rankings GROUP BY ALL)
)
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       sum(n)::BIGINT AS n_rows, count(DISTINCT (board, fetched_at)) AS n_fetches,
       sum(n - 1)::BIGINT AS n_repeats, sum(if(id IS NULL, n, 0))::BIGINT AS n_no_player
FROM copies
GROUP BY feed, hour_start
