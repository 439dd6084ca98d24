SELECT sk_id_curr,
    var_samp(amt_payment) AS instal_amt_payment_var,
    stddev_samp(amt_payment) AS instal_amt_payment_std
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
