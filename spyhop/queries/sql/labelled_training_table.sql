-- uses: trade_aggregates
SELECT unnest(['binary classification', 'multiclass classification', 'regression']) AS problem_type,
       user_id, coalesce(age, 0) AS age, coalesce(referred::INTEGER, 0) AS referred,
       trade_count, sum_fee, mean_amount,
       unnest([
           coalesce(binaryclass_label, 0),
           coalesce(multiclass_label, 0),
           coalesce(TRY_CAST(trunc(reg_label) AS BIGINT), 0)
       ]) AS label
FROM trade_aggregates
JOIN app_users USING (user_id)
JOIN user_labels USING (user_id)
