SELECT if(target IS NULL, 'scoring', 'training') AS role, sk_id_curr, target FROM forms
