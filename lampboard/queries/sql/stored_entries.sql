SELECT item_hash, arg_max(item_type, ord) AS item_type, arg_max(item_id, ord) AS item_id,
       min(ord) AS ord
FROM hash_map
GROUP BY item_hash
