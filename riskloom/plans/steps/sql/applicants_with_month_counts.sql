SELECT sk_id_curr, target, pos_count, cc_count FROM forms
LEFT JOIN (SELECT sk_id_curr, count(*) AS pos_count FROM pos_cash_balance GROUP BY ALL)
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(*) AS cc_count FROM credit_card_balance GROUP BY ALL)
    USING (sk_id_curr)
