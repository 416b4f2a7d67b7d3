-- uses: cleared_filter, grade_levels
SELECT item_type, item_id, player_id, dan_name, level, dan
FROM cleared_filter
JOIN (SELECT DISTINCT * EXCLUDE (src_ord, row_ord) FROM grade_levels) USING (item_type, item_id)
