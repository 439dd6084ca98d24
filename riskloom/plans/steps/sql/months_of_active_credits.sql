SELECT * FROM bureau_balance
WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE credit_active = 'Active')
