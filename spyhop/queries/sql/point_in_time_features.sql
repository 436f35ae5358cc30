-- uses: distinct_trades
WITH cutoffs AS (
    SELECT DISTINCT user_id, TRY_CAST(report_date AS DATE) AS cutoff_date
    FROM prediction_log
    WHERE user_id IN (SELECT user_id FROM app_users)
      AND length(report_date) = 10
      AND CAST(TRY_CAST(report_date AS DATE) AS VARCHAR) = report_date
),
traded AS (
    SELECT c.user_id, c.cutoff_date, count(trade_id) AS trade_count,
           coalesce(sum(fee), 0)::DOUBLE AS sum_fee,
           coalesce(avg(amount), 0) AS mean_amount,
           coalesce(stddev_pop(amount), 0) AS std_amount,
           coalesce(max(amount), 0)::DOUBLE AS max_amount,
           coalesce(min(amount), 0)::DOUBLE AS min_amount,
           avg(CASE WHEN is_real THEN 1 ELSE 0 END) AS percent_true_is_real,
           count(DISTINCT instrument_id) AS num_unique_instrument_id
    FROM cutoffs c
    LEFT JOIN distinct_trades t
      ON t.user_id = c.user_id AND t.ts < c.cutoff_date AND t.loaded_ts < c.cutoff_date
    GROUP BY ALL
),
used AS (
    SELECT c.user_id, c.cutoff_date,
           count(DISTINCT event_id) AS event_count, count(DISTINCT screen) AS num_unique_screen
    FROM cutoffs c
    LEFT JOIN app_events e
      ON e.user_id = c.user_id AND e.ts < c.cutoff_date AND e.received_ts < c.cutoff_date
    GROUP BY ALL
)
SELECT * FROM traded JOIN used USING (user_id, cutoff_date)
