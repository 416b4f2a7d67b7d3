-- uses: identity_claims
WITH RECURSIVE links AS (
    SELECT 'hash:' || item_hash AS a, 'item:' || item_type || ':' || item_id AS b
    FROM identity_claims
), steps AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached AS (
    SELECT a AS node, a AS origin FROM links
    UNION
    SELECT b, origin FROM reached JOIN steps ON a = node WHERE origin < b
), labelled AS (
    SELECT node, min(origin) AS component FROM reached GROUP BY node
)
SELECT node, component,
       count(*) FILTER (node LIKE 'hash:%') OVER (PARTITION BY component) AS n_hashes,
       count(*) FILTER (node LIKE 'item:%') OVER (PARTITION BY component) AS n_items
FROM labelled
