-- uses: rolling_window_members, distinct_trades
SELECT score_month, user_id, total::DOUBLE AS reg_label,
       CASE WHEN total >= 50 THEN 1 ELSE 0 END AS binaryclass_label,
       CASE WHEN total >= 50 THEN 2 WHEN total >= 5 THEN 1 ELSE 0 END AS multiclass_label
FROM (
    SELECT m.score_month, m.user_id, coalesce(sum(fee), 0) AS total
    FROM rolling_window_members m
    LEFT JOIN distinct_trades t ON t.user_id = m.user_id AND t.loaded_ts < m.score_month
    WHERE m.side = 'train'
    GROUP BY ALL
)
