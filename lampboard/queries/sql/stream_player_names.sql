-- uses: feed_names
SELECT player_id, first(name ORDER BY n_rows DESC, name) AS name, max(n_rows) AS name_votes,
       sum(n_rows)::BIGINT AS n_votes
FROM feed_names
GROUP BY player_id
