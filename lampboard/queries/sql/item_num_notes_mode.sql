-- uses: note_votes
SELECT item_type, item_id, num_notes FROM note_votes WHERE place = 1
