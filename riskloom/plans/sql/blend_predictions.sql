SELECT sk_id_curr,
    0.1 * m1 + 0.1 * m2 + 0.1 * m3 + 0.1 * m4 + 0.25 * m5 + 0.25 * m6 + 0.27 * m7 AS target
FROM aligned_scores
