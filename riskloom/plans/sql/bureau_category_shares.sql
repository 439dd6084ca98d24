SELECT key AS sk_id_curr, 'buro_' || indicator_name || '_mean' AS feature_name,
    avg(is_set) AS feature_value
FROM indicators WHERE source_name = 'bureau' AND kept GROUP BY key, indicator_name
