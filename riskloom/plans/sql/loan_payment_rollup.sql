SELECT sk_id_curr, count(dpd_mean) AS loans_with_payments, avg(dpd_mean) AS dpd_mean_mean,
    max(dpd_mean) AS dpd_mean_max, avg(late_share) AS late_share_mean,
    avg(if(if(isnan(amt_credit), NULL, amt_credit) > 0, paid / amt_credit, NULL))
        AS repaid_ratio_mean
FROM previous_application
LEFT JOIN (
    SELECT sk_id_prev, avg(dpd) AS dpd_mean, avg((dpd > 0)::INTEGER) AS late_share,
        coalesce(sum(amt_payment), 0) AS paid
    FROM payments GROUP BY sk_id_prev
) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
