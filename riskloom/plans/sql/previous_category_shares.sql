SELECT key AS sk_id_curr, 'prev_' || indicator_name || '_mean' AS feature_name,
    avg(is_set) AS feature_value
FROM indicators WHERE source_name = 'previous_application' AND kept GROUP BY key, indicator_name
HAVING feature_value > 0
