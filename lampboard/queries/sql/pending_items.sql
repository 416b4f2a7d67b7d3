-- uses: item_list
SELECT item_type, item_id, item_hash, route,
       (SELECT count(*) FROM cached_rankings AS cached
        WHERE cached.item_type = item.item_type AND cached.item_id = item.item_id) AS n_partial_rows
FROM item_list AS item ANTI JOIN completed_items USING (item_type, item_id)
