SELECT * EXCLUDE (file_id, line_no),
    CASE
        WHEN sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau) THEN 'inserted'
        WHEN file_id IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS change_kind
FROM (SELECT * FROM credits UNION ALL BY NAME SELECT * FROM delivered_reports)
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau
    ORDER BY days_credit_update DESC NULLS LAST, file_id DESC NULLS LAST, line_no DESC
) = 1
