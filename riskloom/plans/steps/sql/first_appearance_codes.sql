SELECT sk_id_curr,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'code_gender' AND raw = f.code_gender
    ), -1) AS code_gender,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_car' AND raw = f.flag_own_car
    ), -1) AS flag_own_car,
    coalesce((
        SELECT code FROM form_codes
        WHERE column_name = 'flag_own_realty' AND raw = f.flag_own_realty
    ), -1) AS flag_own_realty
FROM forms f
