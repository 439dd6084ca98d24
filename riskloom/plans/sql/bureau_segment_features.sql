SELECT sk_id_curr, credit_active, count(*) AS credit_count,
    avg(days_credit) AS days_credit_mean,
    var_samp(days_credit) AS days_credit_var,
    avg(days_credit_enddate) AS days_credit_enddate_mean,
    avg(days_credit_update) AS days_credit_update_mean,
    avg(credit_day_overdue) AS credit_day_overdue_mean,
    max(credit_day_overdue)::DOUBLE AS credit_day_overdue_max,
    avg(amt_credit_max_overdue) AS amt_credit_max_overdue_mean,
    avg(amt_credit_sum) AS amt_credit_sum_mean,
    sum(coalesce(amt_credit_sum, 0))::DOUBLE AS amt_credit_sum_sum,
    avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
    sum(coalesce(amt_credit_sum_debt, 0))::DOUBLE AS amt_credit_sum_debt_sum,
    avg(amt_credit_sum_overdue) AS amt_credit_sum_overdue_mean,
    avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
    sum(coalesce(amt_credit_sum_limit, 0))::DOUBLE AS amt_credit_sum_limit_sum,
    max(amt_annuity)::DOUBLE AS amt_annuity_max,
    avg(amt_annuity) AS amt_annuity_mean,
    sum(coalesce(cnt_credit_prolong, 0))::DOUBLE AS cnt_credit_prolong_sum,
    min(months_balance_min)::DOUBLE AS months_balance_min_min,
    max(months_balance_max)::DOUBLE AS months_balance_max_max,
    avg(months_balance_size) AS months_balance_size_mean,
    sum(coalesce(months_balance_size, 0))::DOUBLE AS months_balance_size_sum
FROM credits LEFT JOIN credit_months USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL AND credit_active IS NOT NULL GROUP BY sk_id_curr, credit_active
