-- uses: members, distinct_trades
SELECT m.user_id, window_weeks, count(trade_id) AS trade_count,
       count(DISTINCT ts::DATE) AS active_days,
       coalesce(sum(fee), 0)::DOUBLE AS sum_fee,
       coalesce(avg(amount), 0) AS mean_amount,
       coalesce(max(amount), 0)::DOUBLE AS max_amount
FROM (SELECT user_id, signup_ts, unnest([1, 2, 3, 4]) AS window_weeks FROM members) m
LEFT JOIN distinct_trades t
  ON t.user_id = m.user_id AND ts >= signup_ts AND ts < signup_ts + to_days(7 * window_weeks)
GROUP BY ALL
