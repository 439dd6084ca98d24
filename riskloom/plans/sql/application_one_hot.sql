WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY list_position([
        'name_contract_type', 'name_type_suite', 'name_income_type', 'name_education_type',
        'name_family_status', 'name_housing_type', 'occupation_type',
        'weekday_appr_process_start', 'organization_type', 'fondkapremont_mode',
        'housetype_mode', 'wallsmaterial_mode'
    ], column_name), level_no) - 1 AS feature_no
    FROM vocabulary WHERE source_name = 'application' AND kept
)
SELECT key AS sk_id_curr, column_name, indicator_name AS feature_name,
    feature_no::INTEGER AS feature_no
FROM levels JOIN numbered USING (source_name, column_name, level_name)
