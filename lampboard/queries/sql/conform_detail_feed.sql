SELECT item_type, item_id, id AS player_id, name AS player_name,
       (CASE clear WHEN 'EASY' THEN 2 WHEN 'NORMAL' THEN 3 WHEN 'HARD' THEN 4
                   WHEN 'FULLCOMBO' THEN 5 WHEN 'PERFECT' THEN 5 ELSE 1 END)::BIGINT AS clear,
       pg, gr, minbp, floor(max_score / 2)::BIGINT AS num_notes, fetched_at
FROM detail_rankings
