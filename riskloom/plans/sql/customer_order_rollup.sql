WITH per_order AS (
    SELECT l_orderkey AS o_orderkey, count(*) AS lines,
        count(*) FILTER (l_returnflag = 'R') / count(*) AS share
    FROM lineitem GROUP BY l_orderkey
),
per_customer AS (
    SELECT o_custkey AS c_custkey, count(*) AS order_count,
        coalesce(sum(lines), 0)::BIGINT AS line_count, avg(share) AS returned_share,
        avg(if(isnan(o_totalprice), NULL, o_totalprice)) AS mean_price,
        max(if(isnan(o_totalprice), NULL, o_totalprice)) FILTER (o_orderstatus = 'F')
            AS finished_max_price
    FROM orders LEFT JOIN per_order USING (o_orderkey) GROUP BY o_custkey
)
SELECT * FROM (SELECT c_custkey FROM customer) LEFT JOIN per_customer USING (c_custkey)
