-- The cleaned inputs that the other statements in these folders may use.
-- NaN is found with isnan, because DuckDB skips comparisons with NaN on Parquet columns.
WITH all_forms AS (
    SELECT * REPLACE (
        if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
        if(isnan(own_car_age), NULL, own_car_age) AS own_car_age,
        if(isnan(cnt_fam_members), NULL, cnt_fam_members) AS cnt_fam_members,
        if(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
        if(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
        if(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3,
        if(isnan(elevators_avg), NULL, elevators_avg) AS elevators_avg,
        if(isnan(floorsmax_avg), NULL, floorsmax_avg) AS floorsmax_avg,
        if(isnan(floorsmin_medi), NULL, floorsmin_medi) AS floorsmin_medi,
        if(isnan(years_build_medi), NULL, years_build_medi) AS years_build_medi,
        if(isnan(days_last_phone_change), NULL, days_last_phone_change) AS days_last_phone_change,
        if(isnan(amt_req_credit_bureau_hour), NULL, amt_req_credit_bureau_hour)
            AS amt_req_credit_bureau_hour,
        if(isnan(amt_req_credit_bureau_day), NULL, amt_req_credit_bureau_day)
            AS amt_req_credit_bureau_day,
        if(isnan(amt_req_credit_bureau_week), NULL, amt_req_credit_bureau_week)
            AS amt_req_credit_bureau_week,
        if(isnan(amt_req_credit_bureau_mon), NULL, amt_req_credit_bureau_mon)
            AS amt_req_credit_bureau_mon
    )
    FROM (
        SELECT *, true AS in_train FROM application_train
        UNION ALL BY NAME
        SELECT *, false AS in_train FROM application_test
    )
),
forms AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed)
    FROM all_forms WHERE code_gender IS DISTINCT FROM 'XNA'
),
labelled_forms AS (SELECT * EXCLUDE (in_train) FROM forms WHERE target IS NOT NULL),
labelled_numbers AS (
    SELECT * EXCLUDE (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
        name_income_type, name_education_type, name_family_status, name_housing_type,
        occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
        housetype_mode, wallsmaterial_mode
    ) FROM labelled_forms
),
stable_folds AS (
    SELECT sk_id_curr, target,
        (1 + ('0x' || md5('1001:' || sk_id_curr)[1:8])::BIGINT % 5)::INTEGER AS fold
    FROM labelled_forms
),
spreads AS (
    SELECT sk_id_curr, in_train,
        list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS spread
    FROM forms
),
form_levels AS (
    SELECT sk_id_curr, target, in_train, stated, column_name, raw,
        coalesce(raw, 'nan') AS level_name
    FROM (SELECT *, code_gender IS DISTINCT FROM 'XNA' AS stated FROM all_forms)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
        name_income_type, name_education_type, name_family_status, name_housing_type,
        occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
        housetype_mode, wallsmaterial_mode
    ))
),
form_codes AS (
    SELECT column_name, raw, bool_or(in_train) AS seen_in_train,
        (row_number() OVER (
            PARTITION BY column_name ORDER BY min((NOT in_train, sk_id_curr))
        ) - 1)::INTEGER AS code
    FROM form_levels WHERE stated AND raw IS NOT NULL GROUP BY column_name, raw
),
credits AS (
    SELECT * REPLACE (
        if(isnan(days_credit), NULL, days_credit) AS days_credit,
        if(isnan(credit_day_overdue), NULL, credit_day_overdue) AS credit_day_overdue,
        if(isnan(days_credit_enddate), NULL, days_credit_enddate) AS days_credit_enddate,
        if(isnan(amt_credit_max_overdue), NULL, amt_credit_max_overdue) AS amt_credit_max_overdue,
        if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
        if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
        if(isnan(amt_credit_sum_limit), NULL, amt_credit_sum_limit) AS amt_credit_sum_limit,
        if(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue) AS amt_credit_sum_overdue,
        if(isnan(days_credit_update), NULL, days_credit_update) AS days_credit_update,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity
    ) FROM bureau
),
credit_months AS (
    SELECT sk_id_bureau, min(months_balance)::DOUBLE AS months_balance_min,
        max(months_balance)::DOUBLE AS months_balance_max, count(*) AS months_balance_size
    FROM bureau_balance WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau
),
credit_levels AS (
    SELECT sk_id_bureau, sk_id_curr, column_name, coalesce(raw, 'nan') AS level_name
    FROM bureau UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (credit_active, credit_currency, credit_type)
    )
),
-- One row per source row and text column; the key is the credit in bureau_balance.
levels AS (
    SELECT 'application' AS source_name, sk_id_curr AS key, column_name, level_name
    FROM form_levels
    WHERE stated AND level_name <> 'nan'
        AND column_name NOT IN ('code_gender', 'flag_own_car', 'flag_own_realty')
    UNION ALL
    SELECT 'bureau', sk_id_curr, column_name, level_name FROM credit_levels
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, 'status', coalesce(status, 'nan') FROM bureau_balance
    UNION ALL
    SELECT 'previous_application', sk_id_curr, column_name, coalesce(raw, 'nan')
    FROM previous_application UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        name_contract_type, weekday_appr_process_start, flag_last_appl_per_contract,
        name_cash_loan_purpose, name_contract_status, name_payment_type, code_reject_reason,
        name_type_suite, name_client_type, name_goods_category, name_portfolio,
        name_product_type, channel_type, name_seller_industry, name_yield_group,
        product_combination
    ))
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, 'name_contract_status',
        coalesce(name_contract_status, 'nan')
    FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, 'name_contract_status',
        coalesce(name_contract_status, 'nan')
    FROM credit_card_balance
),
vocabulary AS (
    SELECT source_name, column_name, level_name,
        (row_number() OVER (
            PARTITION BY source_name, column_name ORDER BY level_name = 'nan', level_name
        ) - 1)::INTEGER AS level_no,
        sum(n)::BIGINT AS row_count,
        column_name || '_' || level_name AS indicator_name,
        level_no > 0 OR level_name = 'nan'
            OR source_name NOT IN ('application', 'pos_cash_balance', 'credit_card_balance') AS kept
    FROM (
        SELECT source_name, column_name, level_name, 1 AS n FROM levels
        UNION ALL
        SELECT source_name, column_name, 'nan', 0 FROM levels WHERE source_name <> 'application'
    )
    GROUP BY source_name, column_name, level_name
),
indicators AS (
    SELECT source_name, key, indicator_name, kept, (l.level_name = v.level_name)::INTEGER AS is_set
    FROM levels l JOIN vocabulary v USING (source_name, column_name) WHERE key IS NOT NULL
),
payments AS (
    SELECT *,
        if(
            amt_instalment = 0, nullif(sign(amt_payment), 0) * 'inf'::DOUBLE,
            amt_payment / amt_instalment
        ) AS payment_perc,
        amt_instalment - amt_payment AS payment_diff,
        greatest(days_entry_payment - days_instalment, 0) AS dpd,
        greatest(days_instalment - days_entry_payment, 0) AS dbd
    FROM (
        SELECT * REPLACE (
            if(isnan(num_instalment_version), NULL, num_instalment_version)
                AS num_instalment_version,
            if(isnan(num_instalment_number), NULL, num_instalment_number) AS num_instalment_number,
            if(isnan(days_instalment), NULL, days_instalment) AS days_instalment,
            if(isnan(days_entry_payment), NULL, days_entry_payment) AS days_entry_payment,
            if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
            if(isnan(amt_payment), NULL, amt_payment) AS amt_payment
        ) FROM installments_payments
    )
),
weights AS (
    SELECT unnest(['m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7']) AS model_name,
        unnest([0.1, 0.1, 0.1, 0.1, 0.25, 0.25, 0.27])::DOUBLE AS weight
),
aligned_scores AS (
    SELECT f1.sk_id_curr,
        if(isnan(f1.score), NULL, f1.score) AS m1,
        if(isnan(f2.score), NULL, f2.score) AS m2,
        if(isnan(f3.score), NULL, f3.score) AS m3,
        if(isnan(f4.score), NULL, f4.score) AS m4,
        if(isnan(f5.score), NULL, f5.score) AS m5,
        if(isnan(f6.score), NULL, f6.score) AS m6,
        if(isnan(f7.score), NULL, f7.score) AS m7
    FROM model_scores f1
    JOIN model_scores f2 ON f2.sk_id_curr = f1.sk_id_curr AND f2.model_name = 'm2'
    JOIN model_scores f3 ON f3.sk_id_curr = f1.sk_id_curr AND f3.model_name = 'm3'
    JOIN model_scores f4 ON f4.sk_id_curr = f1.sk_id_curr AND f4.model_name = 'm4'
    JOIN model_scores f5 ON f5.sk_id_curr = f1.sk_id_curr AND f5.model_name = 'm5'
    JOIN model_scores f6 ON f6.sk_id_curr = f1.sk_id_curr AND f6.model_name = 'm6'
    JOIN model_scores f7 ON f7.sk_id_curr = f1.sk_id_curr AND f7.model_name = 'm7'
    WHERE f1.model_name = 'm1'
),
highest_scores AS (
    PIVOT (
        SELECT sk_id_curr, model_name, score FROM model_scores JOIN weights USING (model_name)
        WHERE sk_id_curr IS NOT NULL AND NOT isnan(score)
    ) ON model_name IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7') USING max(score)
),
highest_holdout_scores AS (
    PIVOT (
        SELECT sk_id_curr, model_name, score FROM holdout_scores JOIN weights USING (model_name)
        WHERE sk_id_curr IS NOT NULL AND NOT isnan(score)
    ) ON model_name IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7') USING max(score)
),
validation_scores AS (
    SELECT h.*, target FROM highest_holdout_scores h JOIN application_train USING (sk_id_curr)
    WHERE target + m1 + m2 + m3 + m4 + m5 + m6 + m7 IS NOT NULL
),
labelled_scores AS (
    SELECT h.*, target FROM holdout_scores h JOIN application_train USING (sk_id_curr)
    WHERE target IS NOT NULL AND NOT isnan(score)
),
delivered_fields AS (
    SELECT file_id, line_no,
        regexp_full_match(line_text, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*')
            AS well_quoted,
        [
            if(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, text)
            FOR text IN [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
            ]
        ] AS texts,
        [
            if(regexp_full_match(text, '[+-]?[0-9]{1,18}'), TRY_CAST(text AS BIGINT), NULL)
            FOR text IN texts
        ] AS bigints,
        [
            if(
                regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(text AS DOUBLE)),
                TRY_CAST(text AS DOUBLE), NULL
            )
            FOR text IN texts
        ] AS doubles
    FROM bureau_csv_lines WHERE line_no <> 1 AND line_text <> ''
),
delivered_verdicts AS (
    SELECT *,
        CASE
            WHEN NOT well_quoted THEN 'bad_quotes'
            WHEN len(texts) > 16 THEN 'too_many_fields'
            WHEN list_count(list_select(texts, [1, 2, 9, 5, 6, 7, 8, 10, 11, 12, 13, 15, 16]))
                > list_count(list_select(bigints, [1, 2, 9]))
                + list_count(list_select(doubles, [5, 6, 7, 8, 10, 11, 12, 13, 15, 16]))
                THEN 'bad_number'
            WHEN texts[1] IS NULL THEN 'no_key'
            ELSE 'ok'
        END AS verdict
    FROM delivered_fields
),
delivered_reports AS (
    SELECT file_id, line_no, bigints[1] AS sk_id_bureau, bigints[2] AS sk_id_curr,
        texts[3] AS credit_active, texts[4] AS credit_currency, doubles[5] AS days_credit,
        doubles[6] AS credit_day_overdue, doubles[7] AS days_credit_enddate,
        doubles[8] AS amt_credit_max_overdue, bigints[9] AS cnt_credit_prolong,
        doubles[10] AS amt_credit_sum, doubles[11] AS amt_credit_sum_debt,
        doubles[12] AS amt_credit_sum_limit, doubles[13] AS amt_credit_sum_overdue,
        texts[14] AS credit_type, doubles[15] AS days_credit_update, doubles[16] AS amt_annuity
    FROM delivered_verdicts WHERE verdict = 'ok'
)
