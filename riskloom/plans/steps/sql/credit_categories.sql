SELECT sk_id_bureau, credit_active, credit_currency, credit_type FROM bureau
