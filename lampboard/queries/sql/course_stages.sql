-- uses: best_records
WITH numbered AS (
    SELECT item_hash AS course_hash, unnest(range(1, length(item_hash) // 32)) AS stage_no,
           item_id AS course_id
    FROM hash_lookup
    WHERE item_type = 'course' AND length(item_hash) % 32 = 0
), stages AS (
    SELECT *, substr(course_hash, 32 * stage_no + 1, 32) AS stage_hash FROM numbered
), passed AS (
    SELECT item_hash, player_id FROM best_records WHERE lamp >= 3
)
SELECT stages.*, chart.item_id AS stage_id, count(whole.player_id) AS n_course_passed,
       count(alone.player_id) AS n_both_passed
FROM stages
LEFT JOIN hash_lookup AS chart ON chart.item_hash = stage_hash
LEFT JOIN passed AS whole ON whole.item_hash = course_hash
LEFT JOIN passed AS alone ON alone.item_hash = stage_hash AND alone.player_id = whole.player_id
GROUP BY ALL
