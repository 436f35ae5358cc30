-- uses: leading_feature_values
WITH trained AS (
    SELECT * FROM leading_feature_values
    WHERE signup_ts::DATE BETWEEN DATE '2016-10-01' AND DATE '2017-09-30'
),
cuts AS (
    SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS edges,
           avg(x) AS train_mean, count(*) AS n
    FROM trained
    GROUP BY feature
),
expected AS (
    SELECT feature, len(list_filter(edges, lambda edge: edge < x)) AS bin,
           count(*) / any_value(n) AS train_share
    FROM trained
    JOIN cuts USING (feature)
    GROUP BY ALL
),
later AS (
    SELECT cohort_start, feature, train_mean, len(list_filter(edges, lambda edge: edge < x)) AS bin,
           count(*) AS users, sum(x) AS total
    FROM leading_feature_values
    JOIN cuts USING (feature)
    WHERE signup_ts >= TIMESTAMP '2017-10-01'
    GROUP BY ALL
)
-- Half the summed differences of two distributions is what remains beside their overlap.
SELECT cohort_start, feature, sum(users)::BIGINT AS user_count, train_mean,
       sum(total) / sum(users) AS cohort_mean,
       1 - sum(least(cohort_share, coalesce(train_share, 0))) AS distance
FROM (
    SELECT *, users / sum(users) OVER (PARTITION BY cohort_start, feature) AS cohort_share
    FROM later
)
LEFT JOIN expected USING (feature, bin)
GROUP BY cohort_start, feature, train_mean
