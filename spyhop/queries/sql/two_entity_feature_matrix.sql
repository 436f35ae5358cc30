-- uses: members
SELECT m.user_id, age, referred,
       day(signup_ts)::INTEGER AS signup_day,
       week(signup_ts)::INTEGER AS signup_week,
       month(signup_ts)::INTEGER AS signup_month,
       (isodow(signup_ts) - 1)::INTEGER AS signup_weekday,
       isodow(signup_ts) >= 6 AS signup_weekend,
       count(event_id) AS events_count,
       coalesce(sum(seconds_open), 0)::DOUBLE AS events_sum_seconds_open,
       stddev_pop(seconds_open)::DOUBLE AS events_std_seconds_open,
       max(seconds_open)::DOUBLE AS events_max_seconds_open,
       min(seconds_open)::DOUBLE AS events_min_seconds_open,
       avg(seconds_open)::DOUBLE AS events_mean_seconds_open,
       count(*) FILTER (from_push) / nullif(count(ts), 0) AS events_percent_true_from_push,
       count(*) FILTER (isodow(ts) >= 6) / nullif(count(ts), 0) AS events_percent_true_weekend,
       count(DISTINCT event_type) AS events_num_unique_event_type,
       count(DISTINCT screen) AS events_num_unique_screen,
       count(DISTINCT day(ts)) AS events_num_unique_day,
       count(DISTINCT week(ts)) AS events_num_unique_week,
       count(DISTINCT month(ts)) AS events_num_unique_month,
       count(DISTINCT isodow(ts)) AS events_num_unique_weekday
FROM members m
LEFT JOIN (SELECT DISTINCT * EXCLUDE (received_ts) FROM app_events) e
  ON e.user_id = m.user_id AND ts >= signup_ts AND ts < signup_ts + INTERVAL 21 DAY
GROUP BY m.user_id, age, referred, signup_ts
