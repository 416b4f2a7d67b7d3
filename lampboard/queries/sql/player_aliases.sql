-- uses: feed_names
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n_rows DESC, name) AS name_rank
FROM feed_names
WHERE name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY player_id) > 1
