-- uses: collect_rankings
WITH named AS (
    SELECT player_id, nullif(player_name, '') AS name
    FROM collect_rankings
    WHERE player_id IS NOT NULL
)
SELECT player_id, name
FROM named
GROUP BY player_id, name
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(name) DESC, name) = 1
