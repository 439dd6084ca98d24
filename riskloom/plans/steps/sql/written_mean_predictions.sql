SELECT sk_id_curr, avg(score) AS target FROM model_scores
WHERE sk_id_curr IS NOT NULL AND NOT isnan(score) GROUP BY sk_id_curr
