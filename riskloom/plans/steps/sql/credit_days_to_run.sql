SELECT sk_id_bureau, if(days_credit_enddate > 0, days_credit_enddate, 0) AS days_to_run FROM credits
