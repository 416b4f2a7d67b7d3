-- uses: best_records
SELECT item_hash, count(*) AS n_players,
       count(*) FILTER (lamp = 1) AS n_failed, count(*) FILTER (lamp = 2) AS n_easy,
       count(*) FILTER (lamp = 3) AS n_normal, count(*) FILTER (lamp = 4) AS n_hard,
       count(*) FILTER (lamp = 5) AS n_fullcombo,
       count(*) FILTER (lamp >= 3) / nullif(count(lamp), 0) AS pass_rate,
       avg(score) AS mean_score, median(score) AS median_score, stddev_pop(score) AS stddev_score,
       median(minbp) AS median_minbp
FROM best_records
GROUP BY item_hash
