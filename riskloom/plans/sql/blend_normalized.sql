SELECT sk_id_curr, sum(weight * score) / sum(weight) AS target, count(*)::INTEGER AS model_count
FROM (
    SELECT sk_id_curr, model_name, avg(score) AS score FROM model_scores
    WHERE sk_id_curr IS NOT NULL AND NOT isnan(score) GROUP BY ALL
)
JOIN weights USING (model_name) GROUP BY sk_id_curr
