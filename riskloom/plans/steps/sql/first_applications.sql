SELECT * EXCLUDE (in_train) FROM all_forms WHERE in_train ORDER BY sk_id_curr LIMIT 10000
