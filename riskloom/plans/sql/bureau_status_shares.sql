WITH shares AS (
    SELECT key AS sk_id_bureau, indicator_name, avg(is_set) AS share
    FROM indicators WHERE source_name = 'bureau_balance' GROUP BY key, indicator_name
)
SELECT sk_id_curr, 'buro_' || indicator_name || '_mean_mean' AS feature_name,
    avg(share) AS feature_value
FROM (
    SELECT sk_id_curr, sk_id_bureau,
        unnest((SELECT list(indicator_name) FROM vocabulary WHERE source_name = 'bureau_balance'))
            AS indicator_name
    FROM bureau
)
LEFT JOIN shares USING (sk_id_bureau, indicator_name)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, indicator_name
