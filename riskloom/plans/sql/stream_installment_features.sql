SELECT sk_id_curr, count(*) AS payments, count(*) FILTER (dpd > 0) AS late_payments,
    max(dpd) AS dpd_max, avg(dpd) AS dpd_mean, avg(dbd) AS dbd_mean,
    coalesce(sum(amt_payment), 0) AS amt_payment_sum, max(days_entry_payment) AS last_payment_day
FROM (SELECT DISTINCT * EXCLUDE (days_loaded) FROM payments)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
