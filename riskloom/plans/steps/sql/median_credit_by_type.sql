SELECT credit_type, median(amt_credit_sum) AS median FROM credits
WHERE credit_type IS NOT NULL GROUP BY credit_type
