WITH cells AS (
    SELECT 'api_rankings' AS table_name, to_json(t) AS content FROM api_rankings AS t
    UNION ALL SELECT 'detail_rankings', to_json(t) FROM detail_rankings AS t
    UNION ALL SELECT 'cached_rankings', to_json(t) FROM cached_rankings AS t
), spelled AS (
    SELECT table_name, column_name, (content -> column_name)::VARCHAR AS cell
    FROM information_schema.columns LEFT JOIN cells USING (table_name)
    WHERE table_name IN ('api_rankings', 'detail_rankings', 'cached_rankings')
)
SELECT table_name, column_name, count(cell) AS n_rows, count(*) FILTER (cell = 'null') AS n_null,
       count(*) FILTER (cell IN ('null', '""', '"0"', '0')) AS n_empty_default,
       count(*) FILTER (
           cell IN ('null', '""', '" "', '"NA"', '"N/A"', '"nan"', '"null"', '-1', '65535')
       ) AS n_empty_chosen
FROM spelled
GROUP BY ALL
