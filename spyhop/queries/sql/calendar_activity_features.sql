-- uses: members, observed_trades
SELECT user_id,
       count(DISTINCT day(ts)) AS num_unique_day,
       count(DISTINCT week(ts)) AS num_unique_week,
       count(DISTINCT month(ts)) AS num_unique_month,
       count(DISTINCT isodow(ts)) AS num_unique_weekday,
       avg(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END) AS percent_true_weekend
FROM members
LEFT JOIN observed_trades USING (user_id)
GROUP BY user_id
