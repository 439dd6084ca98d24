WITH blends AS (
    UNPIVOT (
        SELECT target,
            0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7
                AS "none",
            0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7
                AS "m1",
            0.1 * m1 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7
                AS "m2",
            0.1 * m1 + 0.1 * m2 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7
                AS "m3",
            0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7
                AS "m4",
            0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m6 + 0.27 * m7
                AS "m5",
            0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.27 * m7
                AS "m6",
            0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6
                AS "m7"
        FROM validation_scores
    ) ON COLUMNS(* EXCLUDE (target)) INTO NAME left_out VALUE score
),
aucs AS (
    SELECT left_out, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (sum(mean_rank * target) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mean_rank
        FROM blends WINDOW ranking AS (PARTITION BY left_out ORDER BY score)
    )
    GROUP BY left_out
)
SELECT left_out, positives + negatives AS applicants, auc FROM aucs
