WITH observations AS (
    SELECT item_hash, id AS player_id, fetched_at, clear, pg, gr, minbp
    FROM api_rankings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_hash, id, fetched_at
        ORDER BY clear DESC NULLS LAST, pg DESC NULLS LAST, gr DESC NULLS LAST,
                 minbp NULLS LAST) = 1
), marked AS (
    SELECT *, [clear, pg, gr, minbp] IS DISTINCT FROM
              lag([clear, pg, gr, minbp])
                  OVER (PARTITION BY item_hash, player_id ORDER BY fetched_at)
              AS starts
    FROM observations
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY item_hash, player_id ORDER BY fetched_at)
              AS version
    FROM marked
)
SELECT item_hash, player_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY item_hash, player_id ORDER BY version) AS valid_to,
       clear, pg, gr, minbp, count(*) AS n_fetches
FROM numbered
GROUP BY item_hash, player_id, version, clear, pg, gr, minbp
