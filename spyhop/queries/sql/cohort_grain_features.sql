-- uses: members, observed_trades, market_normalize
WITH placed AS (
    SELECT grain, days, CAST(date_trunc(grain, signup_ts) AS DATE) AS cohort_start,
           user_id, age, referred, country
    FROM members, (VALUES ('day', 1), ('week', 7)) AS grains(grain, days)
),
people AS (
    SELECT grain, days, cohort_start, count(*) AS cohort_users, coalesce(avg(age), 0) AS mean_age,
           avg(CASE WHEN referred THEN 1 ELSE 0 END) AS percent_true_referred,
           count(DISTINCT country) AS num_unique_country
    FROM placed
    GROUP BY ALL
),
market AS (
    SELECT grain, cohort_start,
           avg(close_level) AS index_mean, min(close_level) AS index_min,
           max(close_level) AS index_max, stddev_pop(close_level) AS index_std,
           avg(z) AS index_z_mean, min(z) AS index_z_min,
           max(z) AS index_z_max, stddev_pop(z) AS index_z_std
    FROM people
    LEFT JOIN market_normalize
      ON series_name = 'vol_main'
     AND quote_date >= cohort_start - days AND quote_date < cohort_start
    GROUP BY ALL
),
trading AS (
    SELECT grain, placed.cohort_start, count(trade_id) AS trade_count,
           coalesce(sum(amount), 0)::DOUBLE AS sum_amount,
           coalesce(avg(amount), 0) AS mean_amount,
           coalesce(stddev_pop(amount), 0) AS std_amount,
           coalesce(max(amount), 0)::DOUBLE AS max_amount,
           count(DISTINCT instrument_id) AS num_unique_instrument_id
    FROM placed
    LEFT JOIN observed_trades USING (user_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (days)
FROM market
JOIN people USING (grain, cohort_start)
JOIN trading USING (grain, cohort_start)
