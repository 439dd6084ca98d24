SELECT sk_id_prev,
    if(amt_credit = 0, nullif(sign(amt_application), 0) * 'inf'::DOUBLE,
        amt_application / amt_credit) AS app_credit_perc
FROM (SELECT sk_id_prev, if(
    isnan(COLUMNS('^amt_')), NULL,
    COLUMNS('^amt_')
) FROM previous_application)
