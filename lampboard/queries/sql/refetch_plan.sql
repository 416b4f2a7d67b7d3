-- uses: board_spans, route_by_hash
WITH timed AS (
    SELECT *, epoch_us(first_at) // 1000000 AS first_second,
           epoch_us(last_at) // 1000000 AS last_second
    FROM board_spans
), measured AS (
    SELECT *, greatest(last_rows - first_rows, 0) AS gained,
           first_rows * ((last_second - first_second) // 3600) AS watched,
           (max(last_second) OVER () - last_second) // 3600 AS age
    FROM timed
), outlook AS (
    SELECT *, coalesce(sum(gained) OVER () / nullif(sum(watched) OVER (), 0), 0) AS usual
    FROM measured
), boards AS (
    SELECT DISTINCT route, board_type, board_id, last_at AS last_fetched_at, last_rows AS n_rows,
           floor((gained + usual * 24000) / (watched + 24000) * last_rows * age)::BIGINT
               AS expected_new_rows
    FROM route_by_hash LEFT JOIN outlook USING (route, board_type, board_id)
    WHERE board_type IS NOT NULL AND board_id IS NOT NULL
)
SELECT *, row_number() OVER (
    ORDER BY expected_new_rows DESC NULLS FIRST, last_fetched_at, route, board_type, board_id
) - 1 AS position
FROM boards
