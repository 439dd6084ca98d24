SELECT * EXCLUDE (sk_id_curr, target) FROM labelled_numbers
