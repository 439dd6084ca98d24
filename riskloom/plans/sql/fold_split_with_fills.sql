WITH cells AS (
    FROM (
        SELECT sk_id_curr, fold, ext_source_1, ext_source_2, ext_source_3, own_car_age,
            amt_credit / nullif(amt_annuity, 0) AS new_credit_to_annuity_ratio
        FROM labelled_forms JOIN stable_folds USING (sk_id_curr)
    ) UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (sk_id_curr, fold))))
)
SELECT sk_id_curr, feature_name, fold, x IS NULL AS was_missing,
    coalesce(x, (
        SELECT avg(x) FROM cells other
        WHERE other.feature_name = own.feature_name AND other.fold <> own.fold
    )) AS feature_value
FROM cells own
