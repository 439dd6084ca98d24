SELECT sk_id_curr,
    if((1 + cnt_children) = 0, nullif(sign(amt_income_total), 0) * 'inf'::DOUBLE,
        amt_income_total / (1 + cnt_children)) AS new_inc_per_chld
FROM forms
