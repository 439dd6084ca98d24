SELECT sk_id_curr, sk_id_prev, payment_perc, payment_diff, dpd, dbd, (dpd > 0)::INTEGER AS late
FROM payments
