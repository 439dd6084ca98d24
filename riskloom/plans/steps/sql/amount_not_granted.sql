SELECT sk_id_prev, amt_application - amt_credit AS not_granted
FROM (SELECT sk_id_prev, if(
    isnan(COLUMNS('^amt_')), NULL,
    COLUMNS('^amt_')
) FROM previous_application)
