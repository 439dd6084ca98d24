SELECT organization_type, count(*) AS applicants, count(amt_income_total) AS incomes,
    any_value(middle) AS median_income, count(*) FILTER (amt_income_total < middle) AS below_median
FROM (SELECT *, median(amt_income_total) OVER (PARTITION BY organization_type) AS middle FROM forms)
WHERE organization_type IS NOT NULL GROUP BY organization_type
