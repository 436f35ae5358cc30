-- uses: members, observed_trades
SELECT user_id, count(trade_id) AS trade_count,
       coalesce(sum(spread_bps), 0)::DOUBLE AS sum_spread_bps,
       coalesce(stddev_pop(spread_bps), 0)::DOUBLE AS std_spread_bps,
       coalesce(max(spread_bps), 0)::DOUBLE AS max_spread_bps,
       coalesce(min(spread_bps), 0)::DOUBLE AS min_spread_bps,
       coalesce(avg(spread_bps), 0)::DOUBLE AS mean_spread_bps,
       avg(CASE WHEN is_leveraged THEN 1 ELSE 0 END) AS percent_true_is_leveraged,
       count(DISTINCT asset_class) AS num_unique_asset_class
FROM members
LEFT JOIN observed_trades USING (user_id)
LEFT JOIN instruments USING (instrument_id)
GROUP BY user_id
