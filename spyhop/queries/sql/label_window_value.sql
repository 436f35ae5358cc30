-- uses: members, distinct_trades
SELECT user_id, total::DOUBLE AS reg_label,
       CASE WHEN total >= 50 THEN 1 ELSE 0 END AS binaryclass_label,
       CASE WHEN total >= 50 THEN 2 WHEN total >= 5 THEN 1 ELSE 0 END AS multiclass_label,
       signup_ts + INTERVAL 175 DAY <= TIMESTAMP '2018-06-01' AS window_closed
FROM (
    SELECT m.user_id, m.signup_ts, coalesce(sum(fee), 0) AS total
    FROM members m
    LEFT JOIN distinct_trades t
      ON t.user_id = m.user_id
     AND t.ts >= m.signup_ts + INTERVAL 21 DAY AND t.ts < m.signup_ts + INTERVAL 175 DAY
    GROUP BY ALL
)
