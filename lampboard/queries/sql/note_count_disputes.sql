-- uses: note_votes
SELECT item_type, item_id,
       max(num_notes) FILTER (place = 1) AS num_notes,
       max(votes) FILTER (place = 1) AS winner_votes,
       max(num_notes) FILTER (place = 2) AS runner_up,
       max(votes) FILTER (place = 2) AS runner_up_votes,
       sum(votes)::BIGINT AS n_votes, count(*) AS n_values
FROM note_votes
WHERE votes > 0
GROUP BY item_type, item_id
HAVING n_values > 1
