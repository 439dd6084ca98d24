SELECT
    EXISTS (FROM bureau h WHERE h.sk_id_curr = f.sk_id_curr) AS has_bureau,
    EXISTS (FROM previous_application h WHERE h.sk_id_curr = f.sk_id_curr) AS has_previous,
    EXISTS (FROM pos_cash_balance h WHERE h.sk_id_curr = f.sk_id_curr) AS has_pos,
    EXISTS (FROM installments_payments h WHERE h.sk_id_curr = f.sk_id_curr) AS has_installments,
    EXISTS (FROM credit_card_balance h WHERE h.sk_id_curr = f.sk_id_curr) AS has_card,
    count(*) AS applicants, count(target) AS labelled, count(*) FILTER (target = 1) AS defaults,
    avg(target) AS default_rate
FROM forms f GROUP BY 1, 2, 3, 4, 5
