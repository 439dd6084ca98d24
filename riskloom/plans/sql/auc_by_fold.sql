SELECT model_name, fold, count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    (sum(mean_rank * target) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM labelled_scores WINDOW ranking AS (PARTITION BY model_name, fold ORDER BY score)
)
GROUP BY model_name, fold HAVING fold IS NOT NULL
