-- uses: members, observed_trades
SELECT user_id, count(trade_id) AS trade_count,
       coalesce(sum(amount), 0)::DOUBLE AS sum_amount,
       coalesce(stddev_pop(amount), 0)::DOUBLE AS std_amount,
       coalesce(max(amount), 0)::DOUBLE AS max_amount,
       coalesce(min(amount), 0)::DOUBLE AS min_amount,
       coalesce(avg(amount), 0)::DOUBLE AS mean_amount,
       coalesce(sum(fee), 0)::DOUBLE AS sum_fee,
       coalesce(stddev_pop(fee), 0)::DOUBLE AS std_fee,
       coalesce(max(fee), 0)::DOUBLE AS max_fee,
       coalesce(min(fee), 0)::DOUBLE AS min_fee,
       coalesce(avg(fee), 0)::DOUBLE AS mean_fee,
       coalesce(sum(gain), 0)::DOUBLE AS sum_return_pct,
       coalesce(stddev_pop(gain), 0)::DOUBLE AS std_return_pct,
       coalesce(max(gain), 0)::DOUBLE AS max_return_pct,
       coalesce(min(gain), 0)::DOUBLE AS min_return_pct,
       coalesce(avg(gain), 0)::DOUBLE AS mean_return_pct,
       avg(CASE WHEN is_real THEN 1 ELSE 0 END) AS percent_true_is_real,
       count(DISTINCT instrument_id) AS num_unique_instrument_id
FROM members
LEFT JOIN (
    SELECT *, CASE WHEN isfinite(return_pct) THEN return_pct END AS gain FROM observed_trades
) USING (user_id)
GROUP BY user_id
