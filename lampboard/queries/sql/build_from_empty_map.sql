-- uses: merge_catalog, distinct_hashes, conform_detail_feed
WITH entries AS (
    SELECT * FROM hash_lookup SEMI JOIN distinct_hashes USING (item_hash)
), with_ids AS (
    SELECT listing.* REPLACE (coalesce(entries.item_type, listing.item_type) AS item_type,
                              coalesce(entries.item_id, listing.item_id) AS item_id)
    FROM merge_catalog AS listing LEFT JOIN entries USING (item_hash)
), reconciled AS (
    SELECT with_ids.* REPLACE (coalesce(greatest_hash, item_hash) AS item_hash)
    FROM with_ids
    LEFT JOIN (SELECT item_type, item_id, max(item_hash) AS greatest_hash FROM entries GROUP BY ALL)
    USING (item_type, item_id)
), items AS (
    SELECT item_type, item_id, item_hash, title,
           if(item_hash NOT IN ('', 'nan'), 'api', 'detail') AS route
    FROM reconciled
    WHERE item_type IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_type, item_id ORDER BY item_hash IS NULL, src_ord, row_ord) = 1
), fetched AS (
    SELECT items.*, notes AS num_notes, fetched_at
    FROM items JOIN api_rankings USING (item_hash) WHERE route = 'api'
    UNION ALL
    SELECT items.*, num_notes, fetched_at
    FROM items JOIN conform_detail_feed USING (item_type, item_id) WHERE route = 'detail'
), latest AS (
    SELECT * FROM fetched
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY item_type, item_id)
)
SELECT item_type, item_id, item_hash, title, num_notes, route,
       (sum(count(*)) OVER (PARTITION BY item_type, item_id))::BIGINT AS n_records
FROM latest
GROUP BY item_type, item_id, item_hash, title, num_notes, route
QUALIFY row_number() OVER (
    PARTITION BY item_type, item_id ORDER BY count(num_notes) DESC, num_notes) = 1
