SELECT item_hash, id AS player_id,
       max(clear) FILTER (clear BETWEEN 1 AND 5) AS lamp,
       max(2 * pg + gr) FILTER (pg >= 0 AND gr >= 0 AND pg + gr <= notes) AS score,
       min(minbp) FILTER (minbp >= 0) AS minbp,
       max(fetched_at) AS last_seen
FROM api_rankings
WHERE id IS NOT NULL
GROUP BY item_hash, id
