-- uses: level_numbers
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS n_items
    FROM level_numbers WHERE item_type IS NOT NULL AND item_id <> '0'
)
SELECT a.table_name AS table_a, b.table_name AS table_b, count(*) AS n_shared,
       n_shared / (a.n_items + b.n_items - n_shared) AS jaccard,
       count(a.level_number + b.level_number) AS n_rated,
       nullif(corr(a.level_number, b.level_number), 'nan'::DOUBLE) AS correlation
FROM listed AS a JOIN listed AS b USING (item_type, item_id)
WHERE a.table_name < b.table_name
GROUP BY a.table_name, b.table_name, a.n_items, b.n_items
