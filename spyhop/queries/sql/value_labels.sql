-- uses: distinct_trades
SELECT user_id, total::DOUBLE AS reg_label,
       CASE WHEN total >= 50 THEN 1 ELSE 0 END AS binaryclass_label,
       CASE WHEN total >= 50 THEN 2 WHEN total >= 5 THEN 1 ELSE 0 END AS multiclass_label,
       CASE WHEN total >= 50 THEN 'whale' ELSE 'non_whale' END AS whale_name,
       CASE WHEN total >= 50 THEN 'high' WHEN total >= 5 THEN 'medium' ELSE 'low' END AS tier_name
FROM (
    SELECT user_id, coalesce(sum(fee), 0) AS total
    FROM app_users
    LEFT JOIN distinct_trades USING (user_id)
    GROUP BY user_id
)
