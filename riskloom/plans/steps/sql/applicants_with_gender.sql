SELECT sk_id_curr, code_gender FROM all_forms WHERE code_gender IS DISTINCT FROM 'XNA'
