-- uses: members, observed_trades
SELECT user_id, cohort_start, cohort_users, mean_age, percent_true_referred, num_unique_country,
       coalesce(n, 0) AS trade_count,
       coalesce(total, 0)::DOUBLE AS sum_amount,
       coalesce(average, 0) AS mean_amount,
       coalesce(spread, 0) AS std_amount,
       coalesce(highest, 0)::DOUBLE AS max_amount,
       coalesce(products, 0) AS num_unique_instrument_id
FROM members
JOIN (
    SELECT cohort_start, count(*) AS cohort_users, coalesce(avg(age), 0) AS mean_age,
           avg(CASE WHEN referred THEN 1 ELSE 0 END) AS percent_true_referred,
           count(DISTINCT country) AS num_unique_country
    FROM members
    GROUP BY cohort_start
) USING (cohort_start)
LEFT JOIN (
    SELECT cohort_start, count(*) AS n, sum(amount) AS total, avg(amount) AS average,
           stddev_pop(amount) AS spread, max(amount) AS highest,
           count(DISTINCT instrument_id) AS products
    FROM observed_trades
    GROUP BY cohort_start
) USING (cohort_start)
