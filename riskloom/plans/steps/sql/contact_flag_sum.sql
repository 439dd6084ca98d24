SELECT sk_id_curr,
    coalesce(list_sum([flag_mobil, flag_emp_phone, flag_cont_mobile, flag_phone, flag_email]), 0)
        ::DOUBLE AS new_live_ind_sum
FROM forms
