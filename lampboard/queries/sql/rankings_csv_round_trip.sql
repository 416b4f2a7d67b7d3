SELECT * REPLACE (nullif(item_type, '') AS item_type, nullif(item_id, '') AS item_id,
                  nullif(player_name, '') AS player_name)
FROM cached_rankings
