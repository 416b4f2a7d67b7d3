-- uses: record_table, item_table, player_table
WITH scores AS (
    SELECT item_type, item_id, player_id, title, max(2 * pg + gr) AS score
    FROM record_table JOIN item_table USING (item_type, item_id)
    WHERE player_id IS NOT NULL AND pg >= 0 AND gr >= 0 AND pg + gr <= num_notes
    GROUP BY ALL
)
SELECT item_type, item_id,
       row_number() OVER (PARTITION BY item_type, item_id ORDER BY score DESC, player_id) AS place,
       player_id, score, title, name
FROM scores LEFT JOIN player_table USING (player_id)
QUALIFY place <= 10
