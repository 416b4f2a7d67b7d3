-- uses: item_table, player_table, player_grades, manifest_scan
SELECT 'item' AS output,
       row_number() OVER (
           ORDER BY item_type,
                    if(regexp_full_match(item_id, '[0-9]+'), try_cast(item_id AS HUGEINT), NULL)
                        NULLS LAST,
                    item_id) AS position,
       item_type, item_id
FROM item_table
UNION ALL BY NAME
SELECT 'player' AS output, row_number() OVER (ORDER BY player_id) AS position, player_id
FROM player_table
UNION ALL BY NAME
SELECT 'dan' AS output, row_number() OVER (ORDER BY flagged_at, player_id::VARCHAR) AS position,
       player_id, dan_name
FROM player_grades
JOIN (SELECT name AS dan_name, min(src_ord) AS flagged_at
      FROM manifest_scan WHERE is_dan GROUP BY name)
USING (dan_name)
