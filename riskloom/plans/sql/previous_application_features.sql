WITH cleaned AS (
    SELECT sk_id_curr, hour_appr_process_start, days_decision,
        if(
            isnan(COLUMNS('^(amt|rate|cnt)_')), NULL,
            COLUMNS('^(amt|rate|cnt)_')
        ),
        name_contract_status = 'Approved' AS approved, name_contract_status = 'Refused' AS refused
    FROM previous_application
),
derived AS (
    SELECT *, if(amt_credit = 0, nullif(sign(amt_application), 0) * 'inf'::DOUBLE,
        amt_application / amt_credit) AS app_credit_perc
    FROM cleaned
)
SELECT sk_id_curr,
    max(amt_annuity)::DOUBLE AS prev_amt_annuity_max,
    avg(amt_annuity) AS prev_amt_annuity_mean,
    max(amt_application)::DOUBLE AS prev_amt_application_max,
    avg(amt_application) AS prev_amt_application_mean,
    max(amt_credit)::DOUBLE AS prev_amt_credit_max,
    avg(amt_credit) AS prev_amt_credit_mean,
    max(app_credit_perc)::DOUBLE AS prev_app_credit_perc_max,
    nullif(avg(app_credit_perc), 'NaN') AS prev_app_credit_perc_mean,
    max(amt_down_payment)::DOUBLE AS prev_amt_down_payment_max,
    avg(amt_down_payment) AS prev_amt_down_payment_mean,
    max(amt_goods_price)::DOUBLE AS prev_amt_goods_price_max,
    avg(amt_goods_price) AS prev_amt_goods_price_mean,
    max(hour_appr_process_start)::DOUBLE AS prev_hour_appr_process_start_max,
    avg(hour_appr_process_start) AS prev_hour_appr_process_start_mean,
    max(rate_down_payment)::DOUBLE AS prev_rate_down_payment_max,
    avg(rate_down_payment) AS prev_rate_down_payment_mean,
    max(days_decision)::DOUBLE AS prev_days_decision_max,
    avg(days_decision) AS prev_days_decision_mean,
    avg(cnt_payment) AS prev_cnt_payment_mean,
    sum(coalesce(cnt_payment, 0))::DOUBLE AS prev_cnt_payment_sum,
    (max(amt_annuity) FILTER (approved))::DOUBLE AS approved_amt_annuity_max,
    avg(amt_annuity) FILTER (approved) AS approved_amt_annuity_mean,
    (max(amt_application) FILTER (approved))::DOUBLE AS approved_amt_application_max,
    avg(amt_application) FILTER (approved) AS approved_amt_application_mean,
    (max(amt_credit) FILTER (approved))::DOUBLE AS approved_amt_credit_max,
    avg(amt_credit) FILTER (approved) AS approved_amt_credit_mean,
    (max(app_credit_perc) FILTER (approved))::DOUBLE AS approved_app_credit_perc_max,
    nullif(avg(app_credit_perc) FILTER (approved), 'NaN') AS approved_app_credit_perc_mean,
    (max(amt_down_payment) FILTER (approved))::DOUBLE AS approved_amt_down_payment_max,
    avg(amt_down_payment) FILTER (approved) AS approved_amt_down_payment_mean,
    (max(amt_goods_price) FILTER (approved))::DOUBLE AS approved_amt_goods_price_max,
    avg(amt_goods_price) FILTER (approved) AS approved_amt_goods_price_mean,
    (max(hour_appr_process_start) FILTER (approved))::DOUBLE
        AS approved_hour_appr_process_start_max,
    avg(hour_appr_process_start) FILTER (approved) AS approved_hour_appr_process_start_mean,
    (max(rate_down_payment) FILTER (approved))::DOUBLE AS approved_rate_down_payment_max,
    avg(rate_down_payment) FILTER (approved) AS approved_rate_down_payment_mean,
    (max(days_decision) FILTER (approved))::DOUBLE AS approved_days_decision_max,
    avg(days_decision) FILTER (approved) AS approved_days_decision_mean,
    avg(cnt_payment) FILTER (approved) AS approved_cnt_payment_mean,
    (sum(coalesce(cnt_payment, 0)) FILTER (approved))::DOUBLE AS approved_cnt_payment_sum,
    (max(amt_annuity) FILTER (refused))::DOUBLE AS refused_amt_annuity_max,
    avg(amt_annuity) FILTER (refused) AS refused_amt_annuity_mean,
    (max(amt_application) FILTER (refused))::DOUBLE AS refused_amt_application_max,
    avg(amt_application) FILTER (refused) AS refused_amt_application_mean,
    (max(amt_credit) FILTER (refused))::DOUBLE AS refused_amt_credit_max,
    avg(amt_credit) FILTER (refused) AS refused_amt_credit_mean,
    (max(app_credit_perc) FILTER (refused))::DOUBLE AS refused_app_credit_perc_max,
    nullif(avg(app_credit_perc) FILTER (refused), 'NaN') AS refused_app_credit_perc_mean,
    (max(amt_down_payment) FILTER (refused))::DOUBLE AS refused_amt_down_payment_max,
    avg(amt_down_payment) FILTER (refused) AS refused_amt_down_payment_mean,
    (max(amt_goods_price) FILTER (refused))::DOUBLE AS refused_amt_goods_price_max,
    avg(amt_goods_price) FILTER (refused) AS refused_amt_goods_price_mean,
    (max(hour_appr_process_start) FILTER (refused))::DOUBLE AS refused_hour_appr_process_start_max,
    avg(hour_appr_process_start) FILTER (refused) AS refused_hour_appr_process_start_mean,
    (max(rate_down_payment) FILTER (refused))::DOUBLE AS refused_rate_down_payment_max,
    avg(rate_down_payment) FILTER (refused) AS refused_rate_down_payment_mean,
    (max(days_decision) FILTER (refused))::DOUBLE AS refused_days_decision_max,
    avg(days_decision) FILTER (refused) AS refused_days_decision_mean,
    avg(cnt_payment) FILTER (refused) AS refused_cnt_payment_mean,
    (sum(coalesce(cnt_payment, 0)) FILTER (refused))::DOUBLE AS refused_cnt_payment_sum
FROM derived WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
