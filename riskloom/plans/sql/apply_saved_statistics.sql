SELECT sk_id_curr,
    (
        SELECT median(amt_income_total) FROM forms t
        WHERE t.in_train AND t.organization_type = f.organization_type
    ) AS new_inc_by_org,
    coalesce(spread, (SELECT avg(spread) FROM spreads WHERE in_train)) AS new_scores_std,
    spread IS NULL AS std_filled,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'code_gender' AND raw = f.code_gender AND seen_in_train
    ), -1) AS code_gender,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_car' AND raw = f.flag_own_car AND seen_in_train
    ), -1) AS flag_own_car,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_realty' AND raw = f.flag_own_realty AND seen_in_train
    ), -1) AS flag_own_realty
FROM forms f JOIN spreads USING (sk_id_curr) WHERE NOT f.in_train
