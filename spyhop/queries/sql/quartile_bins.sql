-- uses: leading_feature_values
WITH cuts AS (
    SELECT feature, count(*) AS n,
           list_sort(list_distinct(quantile_cont(x, [0.25, 0.5, 0.75]))) AS edges
    FROM leading_feature_values
    GROUP BY feature
),
binned AS (
    SELECT *, len(list_filter(edges, lambda edge: edge < x))::INTEGER AS bin
    FROM leading_feature_values
    JOIN cuts USING (feature)
)
SELECT feature, bin, edges[bin] AS bin_low, edges[bin + 1] AS bin_high, count(*) AS user_count,
       count(*) / any_value(n) AS frequency, avg(x) AS bin_mean, stddev_pop(x) AS bin_std
FROM binned
GROUP BY feature, bin, edges
