SELECT sk_id_curr,
    count(*) FILTER (kind = 'pos') AS pos_rows,
    count(DISTINCT sk_id_prev) FILTER (kind = 'pos') AS pos_accounts,
    count(*) FILTER (kind = 'instal') AS instal_rows,
    count(DISTINCT sk_id_prev) FILTER (kind = 'instal') AS instal_accounts,
    count(*) FILTER (kind = 'cc') AS cc_rows,
    count(DISTINCT sk_id_prev) FILTER (kind = 'cc') AS cc_accounts,
    count(DISTINCT sk_id_prev) AS all_accounts
FROM (
    SELECT 'pos' AS kind, sk_id_curr, sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'instal', sk_id_curr, sk_id_prev FROM installments_payments
    UNION ALL SELECT 'cc', sk_id_curr, sk_id_prev FROM credit_card_balance
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
