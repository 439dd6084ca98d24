SELECT sk_id_curr, target,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'code_gender' AND raw = f.code_gender
    ), -1) AS code_gender,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_car' AND raw = f.flag_own_car
    ), -1) AS flag_own_car,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_realty' AND raw = f.flag_own_realty
    ), -1) AS flag_own_realty,
    days_employed, flag_document_3,
    if(amt_annuity = 0, nullif(sign(amt_credit), 0) * 'inf'::DOUBLE,
        amt_credit / amt_annuity) AS new_credit_to_annuity_ratio,
    if(amt_goods_price = 0, nullif(sign(amt_credit), 0) * 'inf'::DOUBLE,
        amt_credit / amt_goods_price) AS new_credit_to_goods_ratio,
    CASE
        WHEN list_count([*COLUMNS('flag_document_')]) >= 4
        THEN coalesce(list_kurtosis([*COLUMNS('flag_document_')]), 0)
    END AS new_doc_ind_kurt,
    coalesce(list_sum([flag_mobil, flag_emp_phone, flag_cont_mobile, flag_phone, flag_email]), 0)
        ::BIGINT AS new_live_ind_sum,
    if((1 + cnt_children) = 0, nullif(sign(amt_income_total), 0) * 'inf'::DOUBLE,
        amt_income_total / (1 + cnt_children)) AS new_inc_per_chld,
    (SELECT median(amt_income_total) FROM forms WHERE organization_type = f.organization_type)
        AS new_inc_by_org,
    if(days_birth = 0, nullif(sign(days_employed), 0) * 'inf'::DOUBLE,
        days_employed / days_birth) AS new_employ_to_birth_ratio,
    if((1 + amt_income_total) = 0, nullif(sign(amt_annuity), 0) * 'inf'::DOUBLE,
        amt_annuity / (1 + amt_income_total)) AS new_annuity_to_income_ratio,
    ext_source_1 * ext_source_2 * ext_source_3 AS new_ext_sources_prod,
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS new_ext_sources_mean,
    coalesce(spread, avg(spread) OVER ()) AS new_scores_std,
    if(days_birth = 0, nullif(sign(own_car_age), 0) * 'inf'::DOUBLE,
        own_car_age / days_birth) AS new_car_to_birth_ratio,
    if(days_employed = 0, nullif(sign(own_car_age), 0) * 'inf'::DOUBLE,
        own_car_age / days_employed) AS new_car_to_employ_ratio,
    if(days_birth = 0, nullif(sign(days_last_phone_change), 0) * 'inf'::DOUBLE,
        days_last_phone_change / days_birth) AS new_phone_to_birth_ratio,
    if(days_employed = 0, nullif(sign(days_last_phone_change), 0) * 'inf'::DOUBLE,
        days_last_phone_change / days_employed) AS new_phone_to_employed_ratio,
    if(amt_income_total = 0, nullif(sign(amt_credit), 0) * 'inf'::DOUBLE,
        amt_credit / amt_income_total) AS new_credit_to_income_ratio
FROM forms f JOIN spreads USING (sk_id_curr)
