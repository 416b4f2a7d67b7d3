WITH instants AS (
    SELECT fetched_at, count(DISTINCT item_hash) AS boards, count(*) AS n,
           fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) > INTERVAL 30 MINUTE
               AS after_pause
    FROM api_rankings
    GROUP BY fetched_at
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY fetched_at) AS stretch FROM instants
)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, sum(boards)::BIGINT AS n_fetches,
       sum(n)::BIGINT AS n_rows
FROM numbered
GROUP BY stretch
