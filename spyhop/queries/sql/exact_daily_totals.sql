-- uses: observed_trades
SELECT user_id, cohort_start, CAST(ts AS DATE) AS trade_date,
       count(*) AS trade_count,
       coalesce(sum(amount), 0) AS amount,
       coalesce(sum(fee), 0) AS fee,
       coalesce(bool_or(is_real), false) AS any_real,
       min(loaded_ts) AS first_loaded,
       max(loaded_ts) AS last_loaded
FROM observed_trades
GROUP BY ALL
