-- uses: listed_fetches
SELECT * EXCLUDE (fetched_at)
FROM listed_fetches
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY item_type, item_id)
