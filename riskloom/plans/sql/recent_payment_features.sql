SELECT sk_id_curr, span_days, count(*) AS payment_rows, avg(dpd) AS dpd_mean, max(dpd) AS dpd_max,
    avg((dpd > 0)::INTEGER) AS late_share, coalesce(sum(amt_payment), 0) AS amt_payment_sum,
    avg(payment_diff) AS payment_diff_mean
FROM payments
JOIN (VALUES (90), (365), (730)) spans(span_days) ON days_instalment BETWEEN -span_days AND 0
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, span_days
