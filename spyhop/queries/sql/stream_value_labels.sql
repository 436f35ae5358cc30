-- uses: value_labels, distinct_trades
SELECT user_id, reg_label, binaryclass_label, multiclass_label,
       min(loaded_ts) FILTER (so_far >= 50) AS whale_since
FROM value_labels
JOIN (
    SELECT user_id, loaded_ts, sum(fee) OVER (PARTITION BY user_id ORDER BY loaded_ts) AS so_far
    FROM distinct_trades
) USING (user_id)
GROUP BY ALL
