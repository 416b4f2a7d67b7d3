-- uses: record_table
WITH sides AS (
    SELECT 'source' AS side, * FROM record_table
    UNION ALL
    SELECT 'target', item_type, item_id, player_id, clear, pg, gr, minbp
    FROM cached_rankings SEMI JOIN completed_items USING (item_type, item_id)
), kept AS (
    SELECT * FROM sides
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, item_type, item_id, player_id
        ORDER BY clear DESC NULLS LAST, pg DESC NULLS LAST, gr DESC NULLS LAST,
                 minbp NULLS LAST) = 1
)
SELECT * EXCLUDE (side),
       CASE WHEN count(*) OVER same_key = 1 THEN if(side = 'source', 'inserted', 'retained')
            WHEN count(DISTINCT [clear, pg, gr, minbp]) OVER same_key = 1 THEN 'unchanged'
            ELSE 'updated' END AS action
FROM kept
WINDOW same_key AS (PARTITION BY item_type, item_id, player_id)
QUALIFY side = min(side) OVER same_key
