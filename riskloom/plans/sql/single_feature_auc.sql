WITH cells AS (
    SELECT column_name, score, if(score IS NULL, NULL, target) AS target
    FROM (SELECT target, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM labelled_numbers)
    UNPIVOT INCLUDE NULLS (score FOR column_name IN (COLUMNS(* EXCLUDE (target))))
)
SELECT column_name, count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    (sum(mean_rank * target) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
    FROM cells WINDOW ranking AS (PARTITION BY column_name ORDER BY score)
)
GROUP BY column_name
