SELECT sk_id_curr,
    avg(days_credit) AS buro_days_credit_mean,
    var_samp(days_credit) AS buro_days_credit_var,
    avg(days_credit_enddate) AS buro_days_credit_enddate_mean,
    avg(days_credit_update) AS buro_days_credit_update_mean,
    avg(credit_day_overdue) AS buro_credit_day_overdue_mean,
    max(credit_day_overdue)::DOUBLE AS buro_credit_day_overdue_max,
    avg(amt_credit_max_overdue) AS buro_amt_credit_max_overdue_mean,
    avg(amt_credit_sum) AS buro_amt_credit_sum_mean,
    sum(coalesce(amt_credit_sum, 0))::DOUBLE AS buro_amt_credit_sum_sum,
    avg(amt_credit_sum_debt) AS buro_amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0))::DOUBLE AS buro_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) AS buro_amt_credit_sum_overdue_mean,
    avg(amt_credit_sum_limit) AS buro_amt_credit_sum_limit_mean,
    sum(coalesce(amt_credit_sum_limit, 0))::DOUBLE AS buro_amt_credit_sum_limit_sum,
    max(amt_annuity)::DOUBLE AS buro_amt_annuity_max,
    avg(amt_annuity) AS buro_amt_annuity_mean,
    sum(coalesce(cnt_credit_prolong, 0))::DOUBLE AS buro_cnt_credit_prolong_sum,
    min(months_balance_min)::DOUBLE AS buro_months_balance_min_min,
    max(months_balance_max)::DOUBLE AS buro_months_balance_max_max,
    avg(months_balance_size) AS buro_months_balance_size_mean,
    sum(coalesce(months_balance_size, 0))::DOUBLE AS buro_months_balance_size_sum,
    avg(days_credit) FILTER (closed) AS closed_days_credit_mean,
    var_samp(days_credit) FILTER (closed) AS closed_days_credit_var,
    avg(days_credit_enddate) FILTER (closed) AS closed_days_credit_enddate_mean,
    avg(days_credit_update) FILTER (closed) AS closed_days_credit_update_mean,
    avg(credit_day_overdue) FILTER (closed) AS closed_credit_day_overdue_mean,
    (max(credit_day_overdue) FILTER (closed))::DOUBLE AS closed_credit_day_overdue_max,
    avg(amt_credit_max_overdue) FILTER (closed) AS closed_amt_credit_max_overdue_mean,
    avg(amt_credit_sum) FILTER (closed) AS closed_amt_credit_sum_mean,
    (sum(coalesce(amt_credit_sum, 0)) FILTER (closed))::DOUBLE AS closed_amt_credit_sum_sum,
    avg(amt_credit_sum_debt) FILTER (closed) AS closed_amt_credit_sum_debt_mean,
    (sum(coalesce(amt_credit_sum_debt, 0)) FILTER (closed))::DOUBLE
        AS closed_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) FILTER (closed) AS closed_amt_credit_sum_overdue_mean,
    avg(amt_credit_sum_limit) FILTER (closed) AS closed_amt_credit_sum_limit_mean,
    (sum(coalesce(amt_credit_sum_limit, 0)) FILTER (closed))::DOUBLE
        AS closed_amt_credit_sum_limit_sum,
    (max(amt_annuity) FILTER (closed))::DOUBLE AS closed_amt_annuity_max,
    avg(amt_annuity) FILTER (closed) AS closed_amt_annuity_mean,
    (sum(coalesce(cnt_credit_prolong, 0)) FILTER (closed))::DOUBLE
        AS closed_cnt_credit_prolong_sum,
    (min(months_balance_min) FILTER (closed))::DOUBLE AS closed_months_balance_min_min,
    (max(months_balance_max) FILTER (closed))::DOUBLE AS closed_months_balance_max_max,
    avg(months_balance_size) FILTER (closed) AS closed_months_balance_size_mean,
    (sum(coalesce(months_balance_size, 0)) FILTER (closed))::DOUBLE
        AS closed_months_balance_size_sum
FROM (SELECT *, credit_active = 'Closed' AS closed FROM credits)
LEFT JOIN credit_months USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
