-- uses: feature_matrix
-- uses: bureau_category_shares
-- uses: bureau_status_shares
-- uses: pos_status_shares
-- uses: credit_card_status_stats
WITH wide AS (
    SELECT * FROM feature_matrix
    JOIN (
        SELECT sk_id_curr, COLUMNS(
            '^(cnt_|amt_|days_(birth|last)|own_|reg|ext_|flag_[mecp])|_(avg|medi)$'
        ) FROM forms
    ) USING (sk_id_curr)
),
cells AS (
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM wide)
    UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
    UNION ALL
    SELECT sk_id_curr, indicator_name, (f.level_name = v.level_name)::DOUBLE
    FROM form_levels f JOIN vocabulary v USING (column_name)
    WHERE source_name = 'application' AND kept
    UNION ALL FROM bureau_category_shares
    UNION ALL FROM bureau_status_shares
    UNION ALL FROM pos_status_shares
    UNION ALL
    SELECT key, 'prev_' || indicator_name || '_mean', avg(is_set)
    FROM indicators WHERE source_name = 'previous_application' GROUP BY key, indicator_name
    UNION ALL
    SELECT sk_id_curr, 'cc_' || indicator_name || replace(statistic, 'indicator', ''), x
    FROM credit_card_status_stats
    UNPIVOT INCLUDE NULLS (x FOR statistic IN (COLUMNS(* EXCLUDE (sk_id_curr, indicator_name))))
)
SELECT feature_name, (SELECT count(*) FROM forms) - count(x) AS null_count,
    count(*) FILTER (isinf(x)) AS infinite_count, count(*) FILTER (isfinite(x)) AS finite_count,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
    avg(x) FILTER (isfinite(x)) AS mean_value
FROM (
    SELECT feature_name, if(sk_id_curr IN (SELECT sk_id_curr FROM forms), x, NULL) AS x FROM cells
)
GROUP BY feature_name
