SELECT sk_id_curr, count(*) AS month_rows, count(*) FILTER (overdue) AS overdue_rows,
    overdue_rows / month_rows AS overdue_share,
    coalesce(max(status) FILTER (overdue), '0')::INTEGER AS worst_status,
    max(months_balance) FILTER (overdue) AS last_overdue_month
FROM (SELECT *, status IN ('1', '2', '3', '4', '5') AS overdue FROM bureau_balance)
JOIN bureau USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
