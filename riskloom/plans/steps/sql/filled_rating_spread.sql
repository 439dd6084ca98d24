SELECT sk_id_curr, coalesce(spread, avg(spread) OVER ()) AS spread FROM spreads
