-- uses: users_entity, cohorts_entity, exact_daily_totals
WITH days AS (
    SELECT cohort_start, user_id, grouping(user_id) = 1 AS is_cohort,
           count(*) AS tx_count,
           sum(COLUMNS('^(trade_count|amount|fee)$'))::DOUBLE AS "tx_sum_\1",
           stddev_pop(COLUMNS('^(trade_count|amount|fee)$')) AS "tx_std_\1",
           max(COLUMNS('^(trade_count|amount|fee)$'))::DOUBLE AS "tx_max_\1",
           min(COLUMNS('^(trade_count|amount|fee)$'))::DOUBLE AS "tx_min_\1",
           avg(COLUMNS('^(trade_count|amount|fee)$')) AS "tx_mean_\1",
           avg(any_real::INTEGER) AS tx_percent_true_any_real,
           avg((isodow(trade_date) >= 6)::INTEGER) AS tx_percent_true_weekend,
           count(DISTINCT day(trade_date)) AS tx_num_unique_day,
           count(DISTINCT week(trade_date)) AS tx_num_unique_week,
           count(DISTINCT month(trade_date)) AS tx_num_unique_month,
           count(DISTINCT isodow(trade_date)) AS tx_num_unique_weekday
    FROM exact_daily_totals
    GROUP BY GROUPING SETS ((cohort_start, user_id), (cohort_start))
),
people AS (
    SELECT *,
           day(signup_ts)::INTEGER AS signup_day,
           week(signup_ts)::INTEGER AS signup_week,
           month(signup_ts)::INTEGER AS signup_month,
           (isodow(signup_ts) - 1)::INTEGER AS signup_weekday,
           isodow(signup_ts) >= 6 AS signup_weekend
    FROM users_entity
),
peers AS (
    SELECT cohort_start, count(*) AS users_count,
           coalesce(sum(COLUMNS('^(age|initial_deposit|seconds_to_.*)$')), 0)::DOUBLE
               AS "users_sum_\1",
           stddev_pop(COLUMNS('^(age|initial_deposit|seconds_to_.*)$')) AS "users_std_\1",
           max(COLUMNS('^(age|initial_deposit|seconds_to_.*)$'))::DOUBLE AS "users_max_\1",
           min(COLUMNS('^(age|initial_deposit|seconds_to_.*)$'))::DOUBLE AS "users_min_\1",
           avg(COLUMNS('^(age|initial_deposit|seconds_to_.*)$')) AS "users_mean_\1",
           avg(CASE WHEN COLUMNS('^(referred|reached_.*|signup_weekend)$') THEN 1 ELSE 0 END)
               AS "users_percent_true_\1",
           count(DISTINCT COLUMNS('^(country|platform|channel|signup_(day|week|month|weekday))$'))
               AS "users_num_unique_\1"
    FROM people
    GROUP BY cohort_start
),
cohorts AS (
    SELECT cohort_start,
           COLUMNS('^((index|users|tx)_.*)$') AS "cohort_\1",
           day(cohort_start)::INTEGER AS cohort_start_day,
           week(cohort_start)::INTEGER AS cohort_start_week,
           month(cohort_start)::INTEGER AS cohort_start_month,
           (isodow(cohort_start) - 1)::INTEGER AS cohort_start_weekday,
           isodow(cohort_start) >= 6 AS cohort_start_weekend
    FROM cohorts_entity
    JOIN peers USING (cohort_start)
    LEFT JOIN (SELECT * FROM days WHERE is_cohort) USING (cohort_start)
),
joined AS (
    SELECT * EXCLUDE (cohort_start, signup_ts)
    FROM people
    LEFT JOIN (SELECT user_id, COLUMNS('^tx_') FROM days WHERE NOT is_cohort) USING (user_id)
    JOIN cohorts USING (cohort_start)
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'tx_(count|sum|num_unique)')),
       coalesce(COLUMNS('.*tx_(count|sum|num_unique).*'), 0) AS "\0"
FROM joined
