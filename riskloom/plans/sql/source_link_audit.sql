SELECT 'bureau' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_curr) AS null_key_rows,
    count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM all_forms))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau))
        AS repeated_rows,
    (SELECT count(*) FROM all_forms ANTI JOIN bureau USING (sk_id_curr))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_curr))), 0)::BIGINT AS max_rows_per_key
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_bureau) AS null_key_rows,
    count(sk_id_bureau) FILTER (sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance))
        AS repeated_rows,
    (SELECT count(*) FROM bureau ANTI JOIN bureau_balance USING (sk_id_bureau))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_bureau))), 0)::BIGINT AS max_rows_per_key
FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_curr) AS null_key_rows,
    count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM all_forms))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application))
        AS repeated_rows,
    (SELECT count(*) FROM all_forms ANTI JOIN previous_application USING (sk_id_curr))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_curr))), 0)::BIGINT AS max_rows_per_key
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_curr) AS null_key_rows,
    count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM all_forms))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance))
        AS repeated_rows,
    (SELECT count(*) FROM all_forms ANTI JOIN pos_cash_balance USING (sk_id_curr))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_curr))), 0)::BIGINT AS max_rows_per_key
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_curr) AS null_key_rows,
    count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM all_forms))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments))
        AS repeated_rows,
    (SELECT count(*) FROM all_forms ANTI JOIN installments_payments USING (sk_id_curr))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_curr))), 0)::BIGINT AS max_rows_per_key
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS row_count,
    count(*) - count(sk_id_curr) AS null_key_rows,
    count(sk_id_curr) FILTER (sk_id_curr NOT IN (SELECT sk_id_curr FROM all_forms))
        AS orphan_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance))
        AS repeated_rows,
    (SELECT count(*) FROM all_forms ANTI JOIN credit_card_balance USING (sk_id_curr))
        AS parents_without_rows,
    coalesce(list_max(map_values(histogram(sk_id_curr))), 0)::BIGINT AS max_rows_per_key
FROM credit_card_balance
