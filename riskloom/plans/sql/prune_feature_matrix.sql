-- uses: feature_matrix_profile
SELECT feature_name, count(*) FILTER (listed) AS times_listed,
    CASE
        WHEN feature_name IN ('sk_id_curr', 'target') THEN 'reserved'
        WHEN bool_and(listed) THEN 'absent'
        WHEN bool_or(listed) THEN 'dropped'
        ELSE 'input'
    END AS outcome
FROM (
    SELECT feature_name, false AS listed FROM feature_matrix_profile
    UNION ALL VALUES ('sk_id_curr', false), ('target', false)
    UNION ALL SELECT feature_name, true FROM feature_drop_list
)
GROUP BY feature_name
