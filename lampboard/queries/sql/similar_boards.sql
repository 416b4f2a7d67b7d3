-- uses: board_plays
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_hash) AS audience FROM board_plays
), neighbours AS (
    SELECT a.item_hash, b.item_hash AS other_hash, count(*) AS n_shared,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.player_id = b.player_id AND a.item_hash <> b.item_hash
    GROUP BY a.item_hash, b.item_hash, a.audience, b.audience
    HAVING n_shared >= 5
)
SELECT *, row_number() OVER (PARTITION BY item_hash ORDER BY jaccard DESC, other_hash) AS rank
FROM neighbours
QUALIFY rank <= 10
