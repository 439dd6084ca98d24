SELECT sk_id_curr, COLUMNS('^flag_document_'),
    flag_mobil, flag_emp_phone, flag_cont_mobile, flag_phone, flag_email
FROM all_forms
