SELECT sk_id_bureau, indicator_name AS feature_name,
    (c.level_name = v.level_name)::DOUBLE AS feature_value
FROM credit_levels c JOIN vocabulary v USING (column_name)
WHERE source_name = 'bureau' AND v.level_name <> 'nan'
