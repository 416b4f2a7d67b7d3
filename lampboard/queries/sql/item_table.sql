-- uses: item_list, note_votes
SELECT item_type, item_id, item_hash, title, num_notes
FROM item_list JOIN note_votes USING (item_type, item_id)
WHERE place = 1
