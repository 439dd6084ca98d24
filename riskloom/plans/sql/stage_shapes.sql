-- uses: prune_feature_matrix
WITH kept_levels AS (SELECT * FROM vocabulary WHERE kept),
stages AS (
    SELECT 'application' AS stage_name, (SELECT count(*) FROM forms) AS row_count,
        51 + count(*) FILTER (source_name = 'application') AS column_count
    FROM kept_levels
    UNION ALL
    SELECT 'bureau', (SELECT count(DISTINCT sk_id_curr) FROM bureau),
        42 + count(*) FILTER (source_name IN ('bureau', 'bureau_balance'))
    FROM kept_levels
    UNION ALL
    SELECT 'previous_application', (SELECT count(DISTINCT sk_id_curr) FROM previous_application),
        60 + count(*) FILTER (source_name = 'previous_application')
    FROM kept_levels
    UNION ALL
    SELECT 'pos_cash_balance', (SELECT count(DISTINCT sk_id_curr) FROM pos_cash_balance),
        8 + count(*) FILTER (source_name = 'pos_cash_balance')
    FROM kept_levels
    UNION ALL
    SELECT 'installments_payments', count(DISTINCT sk_id_curr), 39 FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', (SELECT count(DISTINCT sk_id_curr) FROM credit_card_balance),
        96 + 5 * count(*) FILTER (source_name = 'credit_card_balance')
    FROM kept_levels
),
pruned AS (
    SELECT (SELECT sum(column_count) FROM stages) - count(*) AS width
    FROM prune_feature_matrix WHERE outcome = 'dropped'
)
SELECT stage_name, row_count, column_count::INTEGER AS column_count
FROM (
    FROM stages
    UNION ALL
    SELECT 'application_train', count(*), (SELECT count(*) FROM (DESCRIBE application_train))
    FROM application_train
    UNION ALL
    SELECT 'application_test', count(*), (SELECT count(*) FROM (DESCRIBE application_test))
    FROM application_test
    UNION ALL SELECT 'labelled', count(target), (FROM pruned) FROM forms
    UNION ALL SELECT 'unlabelled', count(*) - count(target), (FROM pruned) FROM forms
)
