SELECT key AS sk_id_curr, 'cc_' || indicator_name || '_mean' AS feature_name,
    avg(is_set) AS feature_value
FROM indicators WHERE source_name = 'credit_card_balance' GROUP BY key, indicator_name
