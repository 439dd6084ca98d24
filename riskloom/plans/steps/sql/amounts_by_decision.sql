SELECT sk_id_curr,
    avg(amt_application) FILTER (status = 'Approved') AS approved_amt_application_mean,
    (sum(coalesce(amt_application, 0)) FILTER (status = 'Approved'))::DOUBLE
        AS approved_amt_application_sum,
    avg(amt_application) FILTER (status = 'Refused') AS refused_amt_application_mean,
    (sum(coalesce(amt_application, 0)) FILTER (status = 'Refused'))::DOUBLE
        AS refused_amt_application_sum
FROM (
    SELECT sk_id_curr, name_contract_status AS status,
        if(isnan(amt_application), NULL, amt_application) AS amt_application
    FROM previous_application
)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
