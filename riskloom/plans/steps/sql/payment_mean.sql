SELECT sk_id_curr,
    avg(amt_payment) AS instal_amt_payment_mean
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
