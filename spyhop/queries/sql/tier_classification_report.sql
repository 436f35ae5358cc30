-- uses: tier_cases
WITH rates AS (
    SELECT model_type, tier, count(*) FILTER (actual = tier) AS n,
           coalesce(avg((actual = tier)::INTEGER) FILTER (predicted = tier), 0) AS p,
           coalesce(avg((predicted = tier)::INTEGER) FILTER (actual = tier), 0) AS r
    FROM (SELECT *, unnest(['low', 'medium', 'high']) AS tier FROM tier_cases)
    GROUP BY ALL
),
classes AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM rates)
SELECT model_type, tier, n AS support, p AS precision, r AS recall, f AS f1 FROM classes
UNION ALL
SELECT model_type, 'average', sum(n)::BIGINT,
       sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f) / sum(n)
FROM classes
GROUP BY model_type
