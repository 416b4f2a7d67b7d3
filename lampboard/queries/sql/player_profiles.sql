-- uses: player_table, item_plays, player_grades
WITH rated AS (
    SELECT *, sum(passed::INT) OVER item / count(*) OVER item AS rate
    FROM item_plays WINDOW item AS (PARTITION BY item_type, item_id)
)
SELECT player_id, name,
       count(*) FILTER (item_type = 'bms') AS n_charts,
       count(*) FILTER (item_type = 'course') AS n_courses,
       count(*) FILTER (passed) AS n_passed,
       (SELECT count(*) FROM player_grades AS g WHERE g.player_id = p.player_id) AS n_grades,
       first(item_type ORDER BY rate, item_type, item_id) FILTER (passed) AS rarest_type,
       first(item_id ORDER BY rate, item_type, item_id) FILTER (passed) AS rarest_id,
       min(rate) FILTER (passed) AS rarest_rate
FROM player_table AS p LEFT JOIN rated USING (player_id)
GROUP BY player_id, name
