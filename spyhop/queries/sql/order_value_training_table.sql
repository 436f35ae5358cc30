WITH dated AS (
    SELECT c_custkey, o_orderdate, o_orderpriority,
           CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price,
           min(o_orderdate) OVER (PARTITION BY c_custkey) AS signup
    FROM orders
    JOIN customer ON c_custkey = o_custkey
),
second_year AS (
    SELECT c_custkey, sum(price) AS spent
    FROM dated
    WHERE o_orderdate >= signup + INTERVAL 364 DAY AND o_orderdate < signup + INTERVAL 728 DAY
    GROUP BY c_custkey
)
SELECT c_custkey, count(*) AS order_count,
       coalesce(sum(price), 0) AS sum_price,
       coalesce(stddev_pop(price), 0) AS std_price,
       coalesce(max(price), 0) AS max_price,
       coalesce(min(price), 0) AS min_price,
       coalesce(avg(price), 0) AS mean_price,
       count(*) FILTER (o_orderpriority = '1-URGENT') / count(*) AS percent_true_urgent,
       count(*) FILTER (isodow(o_orderdate) >= 6) / count(*) AS percent_true_weekend,
       count(DISTINCT month(o_orderdate)) AS num_unique_month,
       coalesce(spent, 0) AS reg_label,
       CASE WHEN spent >= 600000 THEN 1 ELSE 0 END AS binaryclass_label,
       CASE WHEN spent >= 600000 THEN 2 WHEN spent >= 100000 THEN 1 ELSE 0 END AS multiclass_label
FROM dated
LEFT JOIN second_year USING (c_custkey)
WHERE signup::DATE BETWEEN DATE '1995-01-01' AND DATE '1996-12-31'
  AND o_orderdate < signup + INTERVAL 364 DAY
GROUP BY c_custkey, spent
