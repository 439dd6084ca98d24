SELECT avg(amt_income_total) AS mean FROM forms
