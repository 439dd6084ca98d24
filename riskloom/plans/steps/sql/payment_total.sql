SELECT sk_id_curr,
    sum(coalesce(amt_payment, 0))::DOUBLE AS instal_amt_payment_sum
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
