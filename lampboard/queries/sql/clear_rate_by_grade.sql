-- uses: item_plays, player_grades
SELECT item_type, item_id, dan_name, dan, count(*) AS n_players,
       count(*) FILTER (passed) AS n_passed, n_passed / n_players AS pass_rate
FROM item_plays JOIN player_grades USING (player_id)
GROUP BY item_type, item_id, dan_name, dan
