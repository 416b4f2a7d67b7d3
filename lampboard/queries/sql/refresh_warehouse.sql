-- uses: item_list, refreshed_rankings, level_table, grade_levels
WITH counts AS (
    SELECT item_type, item_id, num_notes
    FROM refreshed_rankings
    GROUP BY item_type, item_id, num_notes
    QUALIFY row_number() OVER (
        PARTITION BY item_type, item_id ORDER BY count(num_notes) DESC, num_notes) = 1
), players AS (
    SELECT player_id, name
    FROM (SELECT player_id, nullif(player_name, '') AS name FROM refreshed_rankings)
    WHERE player_id IS NOT NULL
    GROUP BY player_id, name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(name) DESC, name) = 1
)
SELECT 'item' AS output, item_type, item_id, item_hash, title, num_notes
FROM item_list JOIN counts USING (item_type, item_id)
UNION ALL BY NAME SELECT 'player' AS output, * FROM players
UNION ALL BY NAME
SELECT 'record' AS output, * EXCLUDE (player_name, num_notes) FROM refreshed_rankings
UNION ALL BY NAME SELECT 'level' AS output, * FROM level_table
UNION ALL BY NAME
SELECT 'dan' AS output, player_id, dan_name, max(dan) AS dan
FROM refreshed_rankings JOIN grade_levels USING (item_type, item_id)
WHERE player_id IS NOT NULL AND clear >= 3 AND dan IS NOT NULL
GROUP BY player_id, dan_name
