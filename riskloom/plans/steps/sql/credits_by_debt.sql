SELECT sk_id_bureau, sk_id_curr, amt_credit_sum_debt FROM credits
ORDER BY amt_credit_sum_debt DESC NULLS LAST, sk_id_bureau
