SELECT sk_id_curr,
    min(COLUMNS('^(?:months_|sk_dpd).*')) AS 'pos_\0_min',
    max(COLUMNS('^(?:months_|sk_dpd).*')) AS 'pos_\0_max',
    avg(COLUMNS('^(?:months_|sk_dpd).*')) AS 'pos_\0_mean',
    coalesce(sum(COLUMNS('^(?:months_|sk_dpd).*')), 0) AS 'pos_\0_sum',
    var_samp(COLUMNS('^(?:months_|sk_dpd).*')) AS 'pos_\0_var'
FROM (
    SELECT sk_id_curr, if(
        isnan(COLUMNS('^(?:months_|sk_dpd).*')), NULL,
        COLUMNS('^(?:months_|sk_dpd).*')::DOUBLE
    )
    FROM pos_cash_balance
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
