SELECT key AS sk_id_curr, indicator_name, min(is_set) AS indicator_min,
    max(is_set) AS indicator_max, avg(is_set) AS indicator_mean,
    sum(is_set)::BIGINT AS indicator_sum, var_samp(is_set) AS indicator_var
FROM indicators WHERE source_name = 'credit_card_balance' AND kept GROUP BY key, indicator_name
