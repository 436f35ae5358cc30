-- uses: distinct_trades
SELECT trade_id,
       day(ts)::INTEGER AS ts_day,
       week(ts)::INTEGER AS ts_week,
       month(ts)::INTEGER AS ts_month,
       (isodow(ts) - 1)::INTEGER AS ts_weekday,
       isodow(ts) >= 6 AS ts_weekend,
       country AS user_country,
       age AS user_age,
       day(signup_ts)::INTEGER AS user_signup_day,
       week(signup_ts)::INTEGER AS user_signup_week,
       month(signup_ts)::INTEGER AS user_signup_month,
       (isodow(signup_ts) - 1)::INTEGER AS user_signup_weekday,
       isodow(signup_ts) >= 6 AS user_signup_weekend,
       asset_class AS instrument_asset_class
FROM distinct_trades
LEFT JOIN app_users USING (user_id)
LEFT JOIN instruments USING (instrument_id)
