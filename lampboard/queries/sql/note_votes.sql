-- uses: collect_rankings
SELECT item_type, item_id, num_notes, count(num_notes) AS votes,
       row_number() OVER (PARTITION BY item_type, item_id ORDER BY votes DESC, num_notes) AS place
FROM collect_rankings
WHERE item_type IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_type, item_id, num_notes
