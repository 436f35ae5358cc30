-- uses: members, trade_aggregates
SELECT user_id, signup_ts, cohort_start, coalesce(age, 0) AS age, trade_count, sum_amount, sum_fee,
       max_amount
FROM members
JOIN trade_aggregates USING (user_id)
