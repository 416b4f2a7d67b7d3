-- uses: conform_detail_feed
WITH covered AS (
    SELECT item_hash, item_type, item_id, api_fetched_at, detail_fetched_at
    FROM hash_lookup
    JOIN (SELECT item_hash, max(fetched_at) AS api_fetched_at FROM api_rankings GROUP BY ALL)
        USING (item_hash)
    JOIN (SELECT item_type, item_id, max(fetched_at) AS detail_fetched_at
          FROM detail_rankings GROUP BY ALL)
        USING (item_type, item_id)
), a AS (
    SELECT item_hash, id AS player_id, max(clear) AS clear, max(2 * pg + gr) AS score
    FROM covered JOIN api_rankings USING (item_hash)
    WHERE fetched_at = api_fetched_at AND id IS NOT NULL
    GROUP BY ALL
), d AS (
    SELECT item_hash, player_id, max(clear) AS clear, max(2 * pg + gr) AS score
    FROM covered JOIN conform_detail_feed USING (item_type, item_id)
    WHERE fetched_at = detail_fetched_at AND player_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT item_hash, a.player_id IS NOT NULL AS in_api, d.player_id IS NOT NULL AS in_detail,
           a.clear IS DISTINCT FROM d.clear AS clear_differs,
           a.score IS DISTINCT FROM d.score AS score_differs
    FROM a FULL JOIN d USING (item_hash, player_id)
)
SELECT covered.*,
       count(*) FILTER (in_api AND in_detail) AS n_both,
       count(*) FILTER (NOT in_detail) AS n_api_only,
       count(*) FILTER (NOT in_api) AS n_detail_only,
       count(*) FILTER (in_api AND in_detail AND clear_differs) AS n_clear_differs,
       count(*) FILTER (in_api AND in_detail AND score_differs) AS n_score_differs
FROM covered LEFT JOIN compared USING (item_hash)
GROUP BY ALL
