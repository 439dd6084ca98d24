SELECT sk_id_bureau, feature_name, feature_value
FROM credit_months UNPIVOT INCLUDE NULLS (
    feature_value FOR feature_name IN (months_balance_min, months_balance_max, months_balance_size)
)
UNION ALL
SELECT key, indicator_name || '_mean', avg(is_set)
FROM indicators WHERE source_name = 'bureau_balance' GROUP BY key, indicator_name
HAVING avg(is_set) > 0
