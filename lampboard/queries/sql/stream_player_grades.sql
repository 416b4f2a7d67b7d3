-- uses: listed_fetches, grade_levels
SELECT player_id, dan_name, dan, fetched_at AS first_seen
FROM listed_fetches JOIN grade_levels USING (item_type, item_id)
WHERE player_id IS NOT NULL AND clear >= 3 AND dan IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, dan_name ORDER BY dan DESC, fetched_at) = 1
