SELECT 'application_train' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE application_train))::INTEGER AS column_count
FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE application_test))::INTEGER AS column_count
FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE bureau))::INTEGER AS column_count
FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE bureau_balance))::INTEGER AS column_count
FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE previous_application))::INTEGER AS column_count
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE pos_cash_balance))::INTEGER AS column_count
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE installments_payments))::INTEGER AS column_count
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE credit_card_balance))::INTEGER AS column_count
FROM credit_card_balance
