WITH ranked AS (
    SELECT *, 1 + 10 * (
        row_number() OVER (PARTITION BY model_name ORDER BY score DESC, sk_id_curr) - 1
    ) // count(*) OVER (PARTITION BY model_name) AS tenth
    FROM (
        SELECT model_name, sk_id_curr, target, max(score) AS score FROM labelled_scores GROUP BY ALL
    )
)
SELECT model_name, tenth::INTEGER AS decile, count(*) AS applicants,
    sum(target)::BIGINT AS defaults, avg(score) AS mean_score, avg(target) AS default_rate,
    sum(sum(target)) OVER (PARTITION BY model_name ORDER BY tenth)
        / nullif(sum(sum(target)) OVER (PARTITION BY model_name), 0) AS captured_share
FROM ranked GROUP BY model_name, tenth
