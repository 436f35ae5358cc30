-- uses: members, distinct_trades
SELECT t.*, m.signup_ts, m.cohort_start
FROM distinct_trades t
JOIN members m USING (user_id)
WHERE t.ts >= m.signup_ts AND t.ts < m.signup_ts + INTERVAL 21 DAY
