SELECT sk_id_curr, organization_type,
    (SELECT median(amt_income_total) FROM forms WHERE organization_type = f.organization_type)
        AS new_inc_by_org
FROM forms f
