-- uses: build_warehouse, resume_warehouse
WITH added AS (
    SELECT * FROM build_warehouse EXCEPT ALL SELECT * FROM resume_warehouse
), removed AS (
    SELECT * FROM resume_warehouse EXCEPT ALL SELECT * FROM build_warehouse
)
SELECT output, count(*) AS change, * EXCLUDE (output) FROM added GROUP BY ALL
UNION ALL
SELECT output, -count(*), * EXCLUDE (output) FROM removed GROUP BY ALL
