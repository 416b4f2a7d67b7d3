-- uses: player_grades
WITH pairs AS (
    SELECT a.dan_name AS from_name, a.dan AS from_dan, b.dan_name AS to_name, b.dan AS to_dan,
           count(*) AS n_players
    FROM player_grades AS a JOIN player_grades AS b USING (player_id)
    WHERE a.dan_name <> b.dan_name
    GROUP BY ALL
)
SELECT *, n_players / sum(n_players) OVER origin AS share,
       row_number() OVER (origin ORDER BY n_players DESC, to_dan) = 1 AS is_typical
FROM pairs
WINDOW origin AS (PARTITION BY from_name, from_dan, to_name)
