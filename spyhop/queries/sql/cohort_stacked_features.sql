-- uses: members, observed_trades
SELECT cohort_start,
       coalesce(sum(n), 0)::DOUBLE AS sum_count,
       coalesce(stddev_pop(n), 0)::DOUBLE AS std_count,
       coalesce(max(n), 0)::DOUBLE AS max_count,
       coalesce(min(n), 0)::DOUBLE AS min_count,
       coalesce(avg(n), 0)::DOUBLE AS mean_count,
       coalesce(sum(total), 0)::DOUBLE AS sum_sum_amount,
       coalesce(stddev_pop(total), 0)::DOUBLE AS std_sum_amount,
       coalesce(max(total), 0)::DOUBLE AS max_sum_amount,
       coalesce(min(total), 0)::DOUBLE AS min_sum_amount,
       coalesce(avg(total), 0)::DOUBLE AS mean_sum_amount,
       coalesce(sum(average), 0)::DOUBLE AS sum_mean_amount,
       coalesce(stddev_pop(average), 0)::DOUBLE AS std_mean_amount,
       coalesce(max(average), 0)::DOUBLE AS max_mean_amount,
       coalesce(min(average), 0)::DOUBLE AS min_mean_amount,
       coalesce(avg(average), 0)::DOUBLE AS mean_mean_amount,
       coalesce(sum(highest), 0)::DOUBLE AS sum_max_amount,
       coalesce(stddev_pop(highest), 0)::DOUBLE AS std_max_amount,
       coalesce(max(highest), 0)::DOUBLE AS max_max_amount,
       coalesce(min(highest), 0)::DOUBLE AS min_max_amount,
       coalesce(avg(highest), 0)::DOUBLE AS mean_max_amount
FROM (
    SELECT m.cohort_start, user_id, count(trade_id) AS n, coalesce(sum(amount), 0) AS total,
           avg(amount) AS average, max(amount) AS highest
    FROM members m
    LEFT JOIN observed_trades USING (user_id)
    GROUP BY ALL
)
GROUP BY cohort_start
