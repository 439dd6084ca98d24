SELECT sk_id_curr,
    min(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')) AS 'cc_\0_min',
    max(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')) AS 'cc_\0_max',
    avg(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')) AS 'cc_\0_mean',
    coalesce(sum(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')), 0) AS 'cc_\0_sum',
    var_samp(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')) AS 'cc_\0_var',
    count(*) AS cc_count
FROM (
    SELECT sk_id_curr, if(
        isnan(COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')), NULL,
        COLUMNS('^(?:amt_|cnt_|months_|sk_dpd).*')::DOUBLE
    )
    FROM credit_card_balance
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
