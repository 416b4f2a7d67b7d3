-- uses: resumed_grades, player_grades
SELECT player_id, dan_name, resumed.dan AS old_dan, fresh.dan AS new_dan,
       CASE WHEN old_dan IS NULL THEN 'new' WHEN new_dan IS NULL THEN 'lost'
            WHEN new_dan > old_dan THEN 'raised' ELSE 'lowered' END AS change
FROM resumed_grades AS resumed FULL JOIN player_grades AS fresh USING (player_id, dan_name)
WHERE old_dan IS DISTINCT FROM new_dan
