-- uses: grade_levels, record_table
WITH passed AS (
    SELECT item_type, item_id, count(DISTINCT player_id) AS n
    FROM record_table WHERE clear >= 3 GROUP BY ALL
)
SELECT src_ord, row_ord, dan_name, item_type, item_id, level, coalesce(n, 0) AS n_passed,
       CASE WHEN dan IS NULL THEN if(n_passed > 0, 'blocking', 'not_integer')
            WHEN item_type IS NULL OR coalesce(item_id, '0') = '0' THEN 'unidentified'
            WHEN count(DISTINCT dan) OVER (PARTITION BY dan_name, item_type, item_id) > 1
                THEN 'conflicting'
            WHEN n_passed = 0 THEN 'never_passed'
            ELSE 'ok' END AS status
FROM grade_levels LEFT JOIN passed USING (item_type, item_id)
