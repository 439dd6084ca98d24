WITH cells AS (
    SELECT 'application_train' AS table_name, * FROM (
        SELECT COLUMNS('^(target|cnt_|amt_|days_|own_|reg|ext_|flag_[^o])|_(avg|medi)$')::DOUBLE
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'application_test' AS table_name, * FROM (
        SELECT COLUMNS('^(cnt_|amt_|days_|own_|reg|ext_|flag_[^o])|_(avg|medi)$')::DOUBLE
        FROM application_test
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau' AS table_name, * FROM (
        SELECT COLUMNS('^(days_|amt_|cnt_|credit_day)')::DOUBLE
        FROM bureau
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bureau_balance' AS table_name, * FROM (
        SELECT COLUMNS('^months_')::DOUBLE
        FROM bureau_balance
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'previous_application' AS table_name, * FROM (
        SELECT COLUMNS('^(amt_|hour_|rate_|days_|cnt_)')::DOUBLE
        FROM previous_application
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pos_cash_balance' AS table_name, * FROM (
        SELECT COLUMNS('^(months_|sk_dpd)')::DOUBLE
        FROM pos_cash_balance
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'installments_payments' AS table_name, * FROM (
        SELECT COLUMNS('^(num_|days_|amt_)')::DOUBLE
        FROM installments_payments
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, * FROM (
        SELECT COLUMNS('^(amt_|cnt_|months_|sk_dpd)')::DOUBLE
        FROM credit_card_balance
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
),
classified AS (
    SELECT *, if(isnan(x), NULL, x) AS present, starts_with(column_name, 'days_') AND x = 365243
        AS sentinel,
        if(sentinel, NULL, present) AS ordinary
    FROM cells
)
SELECT table_name, column_name, count(*) - count(present) AS missing_count,
    count(*) FILTER (sentinel) AS sentinel_count, count(ordinary) AS value_count,
    count(*) FILTER (ordinary = 0) AS zero_count, min(ordinary) AS min_value,
    max(ordinary) AS max_value, avg(ordinary) AS mean_value
FROM classified GROUP BY table_name, column_name
