-- uses: best_records
WITH placed AS (
    SELECT item_hash, player_id, score,
           row_number() OVER (PARTITION BY item_hash ORDER BY score DESC, player_id) AS place
    FROM best_records WHERE score IS NOT NULL
), looking AS (
    SELECT *, place + unnest([-3, -2, -1, 1, 2, 3]) AS other_place FROM placed
), rivals AS (
    SELECT a.player_id, b.player_id AS rival_id, count(*) AS n_meetings,
           count(*) FILTER (a.score > b.score) AS wins,
           count(*) FILTER (a.score < b.score) AS losses,
           count(*) FILTER (a.score = b.score) AS draws
    FROM looking AS a JOIN placed AS b ON a.item_hash = b.item_hash AND a.other_place = b.place
    GROUP BY a.player_id, b.player_id
    HAVING n_meetings >= 2
)
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n_meetings DESC, rival_id) AS rank
FROM rivals
QUALIFY rank <= 3
