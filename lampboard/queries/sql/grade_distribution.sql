-- uses: grade_levels, record_table, player_grades
WITH ladder AS (
    SELECT DISTINCT dan_name, dan FROM grade_levels WHERE dan IS NOT NULL
), passed AS (
    SELECT player_id, dan_name, dan
    FROM record_table JOIN grade_levels USING (item_type, item_id) WHERE clear >= 3
), missed AS (
    SELECT player_id, dan_name, ladder.dan
    FROM player_grades JOIN ladder USING (dan_name) WHERE ladder.dan < player_grades.dan
    EXCEPT
    SELECT * FROM passed
), holders AS (
    SELECT dan_name, dan AS held,
           EXISTS (FROM missed
                   WHERE missed.player_id = g.player_id AND missed.dan_name = g.dan_name)
               AS skipped
    FROM player_grades AS g
)
SELECT dan_name, dan, count(*) FILTER (held = dan) AS n_holders,
       count(*) FILTER (held >= dan) AS n_at_least,
       n_at_least / nullif(count(held), 0) AS share_at_least,
       count(*) FILTER (held = dan AND skipped) AS n_skipped
FROM ladder LEFT JOIN holders USING (dan_name)
GROUP BY dan_name, dan
