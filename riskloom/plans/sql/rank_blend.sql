WITH ranked AS (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2
        / count(*) OVER (PARTITION BY model_name) AS relative_rank
    FROM (FROM highest_scores WHERE m1 + m2 + m3 + m4 + m5 + m6 + m7 IS NOT NULL)
    UNPIVOT (score FOR model_name IN (m1, m2, m3, m4, m5, m6, m7))
    WINDOW ranking AS (PARTITION BY model_name ORDER BY score)
)
SELECT sk_id_curr, sum(weight * relative_rank) / 1.17 AS target
FROM ranked JOIN weights USING (model_name) GROUP BY sk_id_curr
