-- uses: union_rankings, route_by_hash
WITH incoming AS (
    SELECT 'api' AS route, '' AS board_type, item_hash AS board_id, id AS player_id,
           name AS player_name, clear, pg, gr, minbp, notes AS num_notes, fetched_at
    FROM api_incoming
    UNION ALL
    SELECT 'detail', item_type, item_id, id, name,
           CASE clear WHEN 'EASY' THEN 2 WHEN 'NORMAL' THEN 3 WHEN 'HARD' THEN 4
                      WHEN 'FULLCOMBO' THEN 5 WHEN 'PERFECT' THEN 5 ELSE 1 END,
           pg, gr, minbp, floor(max_score / 2)::BIGINT, fetched_at
    FROM detail_incoming
), history AS (
    SELECT *, false AS is_new FROM union_rankings UNION ALL SELECT *, true FROM incoming
), sizes AS (
    SELECT route, board_type, board_id, fetched_at, count(DISTINCT player_id) AS n_players,
           bool_or(is_new) AS is_new
    FROM history
    GROUP BY ALL
), judged AS (
    SELECT *, bool_or(is_new) OVER (PARTITION BY route, board_type, board_id) AS touched,
           max(n_players) OVER (
               PARTITION BY route, board_type, board_id ORDER BY fetched_at) AS most
    FROM sizes
), chosen AS (
    SELECT route, board_type, board_id, max(fetched_at) AS fetched_at
    FROM judged
    WHERE NOT (touched AND most - n_players > 1 AND 10 * n_players < 9 * most)
    GROUP BY ALL
)
SELECT item_type, item_id, player_id, player_name, clear, pg, gr, minbp, num_notes
FROM route_by_hash
JOIN chosen USING (route, board_type, board_id)
JOIN history USING (route, board_type, board_id, fetched_at)
