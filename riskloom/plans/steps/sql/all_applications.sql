SELECT * EXCLUDE (in_train) FROM all_forms
