-- uses: installment_features
SELECT * FROM installment_features
JOIN (
    SELECT sk_id_curr,
        max(CASE WHEN days_loaded <= -365 THEN 1 WHEN days_loaded <= -30 THEN 2 ELSE 3 END)
            AS last_load
    FROM payments GROUP BY sk_id_curr
) USING (sk_id_curr)
