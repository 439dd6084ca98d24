WITH marked AS (
    SELECT *, count(*) OVER same_id AS copies,
        count(DISTINCT if(isnan(score), NULL, score)) OVER same_id AS different_scores
    FROM model_scores WINDOW same_id AS (PARTITION BY model_name, sk_id_curr)
)
SELECT model_name, count(*) AS row_count, count(*) - count(sk_id_curr) AS null_id_rows,
    count(*) FILTER (score IS NULL OR isnan(score)) AS missing_score_rows,
    count(*) FILTER (NOT isnan(score) AND (score < 0 OR score > 1)) AS out_of_range_rows,
    count(DISTINCT sk_id_curr) FILTER (copies > 1) AS repeated_ids,
    count(DISTINCT sk_id_curr) FILTER (different_scores > 1) AS conflicting_ids,
    (SELECT count(DISTINCT sk_id_curr) FROM model_scores) - count(DISTINCT sk_id_curr)
        AS missing_ids
FROM marked GROUP BY model_name
