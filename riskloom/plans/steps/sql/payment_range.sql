SELECT sk_id_curr,
    min(amt_payment)::DOUBLE AS instal_amt_payment_min,
    max(amt_payment)::DOUBLE AS instal_amt_payment_max
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
