-- uses: leading_features
SELECT signup_ts, cohort_start,
       unnest(['age', 'trade_count', 'sum_amount', 'sum_fee', 'max_amount']) AS feature,
       unnest([age, trade_count, sum_amount, sum_fee, max_amount]::DOUBLE[]) AS x
FROM leading_features
