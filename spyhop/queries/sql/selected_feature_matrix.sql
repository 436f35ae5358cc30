-- uses: feature_matrix
SELECT user_id, tx_sum_fee, tx_max_fee, tx_mean_fee, tx_std_fee, tx_sum_amount, tx_max_amount,
       tx_mean_amount, tx_min_amount, initial_deposit, tx_sum_trade_count, tx_count,
       tx_percent_true_any_real, tx_num_unique_week, tx_percent_true_weekend, age, channel,
       signup_weekday, cohort_users_count, cohort_users_mean_initial_deposit, cohort_tx_mean_fee
FROM feature_matrix
