-- uses: union_rankings
WITH fetches AS (
    SELECT route, board_type, board_id, fetched_at, list(DISTINCT player_id) AS players
    FROM union_rankings
    WHERE player_id IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT *, lag(fetched_at) OVER board AS previous_fetched_at, lag(players) OVER board AS earlier,
           max(len(players)) OVER board AS most
    FROM fetches
    WINDOW board AS (PARTITION BY route, board_type, board_id ORDER BY fetched_at)
)
SELECT route, board_type, board_id, fetched_at, previous_fetched_at, len(players) AS n_players,
       len(players) - len(list_intersect(players, earlier)) AS n_joined,
       len(earlier) - len(list_intersect(players, earlier)) AS n_left,
       10 * len(players) < 9 * most AND most - len(players) > 1 AS cut_off
FROM pairs
WHERE previous_fetched_at IS NOT NULL
