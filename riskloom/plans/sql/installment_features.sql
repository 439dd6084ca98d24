SELECT sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    min(num_instalment_number)::DOUBLE AS instal_num_instalment_number_min,
    max(num_instalment_number)::DOUBLE AS instal_num_instalment_number_max,
    avg(num_instalment_number) AS instal_num_instalment_number_mean,
    max(dpd)::DOUBLE AS instal_dpd_max,
    avg(dpd) AS instal_dpd_mean,
    sum(coalesce(dpd, 0))::DOUBLE AS instal_dpd_sum,
    min(dpd)::DOUBLE AS instal_dpd_min,
    stddev_samp(dpd) AS instal_dpd_std,
    max(dbd)::DOUBLE AS instal_dbd_max,
    avg(dbd) AS instal_dbd_mean,
    sum(coalesce(dbd, 0))::DOUBLE AS instal_dbd_sum,
    min(dbd)::DOUBLE AS instal_dbd_min,
    stddev_samp(dbd) AS instal_dbd_std,
    max(payment_perc)::DOUBLE AS instal_payment_perc_max,
    nullif(avg(payment_perc), 'NaN') AS instal_payment_perc_mean,
    if(bool_or(isinf(payment_perc)), NULL, var_samp(payment_perc) FILTER (isfinite(payment_perc)))
        AS instal_payment_perc_var,
    min(payment_perc)::DOUBLE AS instal_payment_perc_min,
    if(bool_or(isinf(payment_perc)), NULL,
        stddev_samp(payment_perc) FILTER (isfinite(payment_perc)))
        AS instal_payment_perc_std,
    max(payment_diff)::DOUBLE AS instal_payment_diff_max,
    avg(payment_diff) AS instal_payment_diff_mean,
    var_samp(payment_diff) AS instal_payment_diff_var,
    min(payment_diff)::DOUBLE AS instal_payment_diff_min,
    stddev_samp(payment_diff) AS instal_payment_diff_std,
    max(amt_instalment)::DOUBLE AS instal_amt_instalment_max,
    avg(amt_instalment) AS instal_amt_instalment_mean,
    sum(coalesce(amt_instalment, 0))::DOUBLE AS instal_amt_instalment_sum,
    min(amt_instalment)::DOUBLE AS instal_amt_instalment_min,
    stddev_samp(amt_instalment) AS instal_amt_instalment_std,
    min(amt_payment)::DOUBLE AS instal_amt_payment_min,
    max(amt_payment)::DOUBLE AS instal_amt_payment_max,
    avg(amt_payment) AS instal_amt_payment_mean,
    sum(coalesce(amt_payment, 0))::DOUBLE AS instal_amt_payment_sum,
    stddev_samp(amt_payment) AS instal_amt_payment_std,
    max(days_entry_payment)::DOUBLE AS instal_days_entry_payment_max,
    avg(days_entry_payment) AS instal_days_entry_payment_mean,
    sum(coalesce(days_entry_payment, 0))::DOUBLE AS instal_days_entry_payment_sum,
    stddev_samp(days_entry_payment) AS instal_days_entry_payment_std,
    count(*) AS instal_count
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
