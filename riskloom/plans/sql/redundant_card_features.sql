-- uses: credit_card_features
WITH cells AS (
    UNPIVOT credit_card_features ON COLUMNS(* EXCLUDE (sk_id_curr, cc_count))
    INTO NAME feature VALUE x
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS applicants,
    corr(a.x, b.x) AS correlation
FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
GROUP BY a.feature, b.feature
HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(correlation) >= 0.95
