-- uses: observed_trades
SELECT user_id, deadline, count(*) AS trade_count, count(DISTINCT ts::DATE) AS active_days,
       coalesce(sum(fee), 0)::DOUBLE AS sum_fee,
       coalesce(avg(amount), 0) AS mean_amount,
       coalesce(max(amount), 0)::DOUBLE AS max_amount
FROM (SELECT *, signup_ts + INTERVAL 23 DAY AS deadline FROM observed_trades)
WHERE loaded_ts < deadline AND deadline < (SELECT max(loaded_ts) FROM trades)
GROUP BY ALL
