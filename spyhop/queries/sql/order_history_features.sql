WITH lines AS (
    SELECT l_orderkey AS o_orderkey, count(*) AS n,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity,
           count(*) FILTER (isfinite(l_quantity)) AS quantities,
           sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS worth
    FROM lineitem
    GROUP BY l_orderkey
),
whole_orders AS (
    SELECT o_custkey AS c_custkey, o_orderkey, o_orderstatus, quantity, quantities,
           CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price,
           coalesce(n, 0) AS n, coalesce(worth, 0) AS worth
    FROM orders
    LEFT JOIN lines USING (o_orderkey)
),
nations AS (
    SELECT c_nationkey, count(*) AS people, avg(c_acctbal) FILTER (isfinite(c_acctbal)) AS balance
    FROM customer
    GROUP BY c_nationkey
)
SELECT c_custkey, count(o_orderkey) AS order_count,
       coalesce(sum(price), 0) AS sum_price,
       coalesce(stddev_pop(price), 0) AS std_price,
       count(DISTINCT o_orderstatus) AS num_unique_status,
       coalesce(sum(n), 0)::BIGINT AS line_count,
       coalesce(sum(quantity) / sum(quantities), 0) AS mean_quantity,
       coalesce(avg(n), 0) AS mean_order_lines,
       coalesce(max(worth), 0) AS max_order_value,
       coalesce(any_value(people), 0) AS nation_customers,
       coalesce(any_value(balance), 0) AS nation_mean_acctbal
FROM customer
LEFT JOIN whole_orders USING (c_custkey)
LEFT JOIN nations USING (c_nationkey)
GROUP BY c_custkey
