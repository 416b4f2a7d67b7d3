SELECT *,
       concat_ws(',',
           if(id IS NULL, 'no_player', NULL),
           if(clear BETWEEN 1 AND 5, NULL, 'bad_clear'),
           if(pg >= 0 AND gr >= 0 AND minbp >= 0, NULL, 'bad_count'),
           if(notes >= 1, NULL, 'bad_notes'),
           if(pg::HUGEINT + gr > notes, 'too_many_hits', NULL)) AS reasons
FROM api_rankings
WHERE reasons <> ''
