WITH learned AS (
    SELECT *,
        row_number() OVER (PARTITION BY column_name ORDER BY level_name = 'nan', level_name) - 1
            AS level_no,
        column_name || '_' || level_name AS feature_name
    FROM (
        SELECT column_name, level_name FROM form_levels WHERE in_train
        UNION SELECT column_name, 'nan' FROM form_levels
    )
)
SELECT sk_id_curr, column_name, level_no::INTEGER AS level_no, feature_name,
    level_no IS NULL AS unseen
FROM form_levels LEFT JOIN learned USING (column_name, level_name) WHERE NOT in_train
