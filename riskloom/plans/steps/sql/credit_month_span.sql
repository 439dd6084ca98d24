SELECT * FROM credit_months
