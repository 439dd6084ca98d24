SELECT sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique
FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
