WITH tallies AS (
    SELECT item_hash, notes, count(DISTINCT id) AS votes
    FROM api_rankings WHERE id IS NOT NULL AND notes IS NOT NULL GROUP BY ALL
)
SELECT item_hash, first(notes ORDER BY votes DESC, notes) AS num_notes, max(votes) AS winner_votes,
       sum(votes)::BIGINT AS n_votes
FROM tallies
GROUP BY item_hash
