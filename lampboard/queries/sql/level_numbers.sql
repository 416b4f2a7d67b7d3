-- uses: level_table
SELECT table_name, item_type, item_id,
       max(if(length(digits) <= 9, try_cast(digits AS BIGINT), NULL)) AS level_number
FROM (SELECT *, regexp_extract(level, '[0-9]+') AS digits FROM level_table)
GROUP BY table_name, item_type, item_id
