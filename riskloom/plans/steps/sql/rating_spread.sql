SELECT sk_id_curr, spread FROM spreads
