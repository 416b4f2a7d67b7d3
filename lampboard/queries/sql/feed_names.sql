SELECT id AS player_id, nullif(name, '') AS name, count(nullif(name, '')) AS n_rows,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT id, name, fetched_at FROM api_rankings
      UNION ALL SELECT id, name, fetched_at FROM detail_rankings)
WHERE id IS NOT NULL
GROUP BY 1, 2
