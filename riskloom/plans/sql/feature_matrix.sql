-- uses: application_features
-- uses: bureau_features
-- uses: previous_application_features
-- uses: pos_cash_features
-- uses: installment_features
-- uses: credit_card_features
SELECT * FROM application_features
LEFT JOIN bureau_features USING (sk_id_curr)
LEFT JOIN previous_application_features USING (sk_id_curr)
LEFT JOIN pos_cash_features USING (sk_id_curr)
LEFT JOIN installment_features USING (sk_id_curr)
LEFT JOIN credit_card_features USING (sk_id_curr)
