WITH highest AS (
    SELECT sk_id_curr, model_name, max(score) AS x FROM model_scores WHERE NOT isnan(score)
    GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_ids,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation,
    avg(abs(a.x - b.x)) AS mean_abs_difference
FROM highest a JOIN highest b ON a.sk_id_curr = b.sk_id_curr AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name
