SELECT sk_id_curr,
    count(*) AS instal_amt_payment_size
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
