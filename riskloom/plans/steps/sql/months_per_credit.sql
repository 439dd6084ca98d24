SELECT sk_id_curr,
    avg(months_balance_size) AS buro_months_balance_size_mean,
    sum(coalesce(months_balance_size, 0))::DOUBLE AS buro_months_balance_size_sum
FROM credits LEFT JOIN credit_months USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
