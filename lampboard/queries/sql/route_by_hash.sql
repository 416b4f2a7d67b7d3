-- uses: item_list
SELECT item_type, item_id, route, if(route = 'api', '', item_type) AS board_type,
       if(route = 'api', item_hash, item_id) AS board_id
FROM item_list
