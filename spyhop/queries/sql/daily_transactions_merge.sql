-- uses: exact_daily_totals
SELECT user_id, trade_date, trade_count, amount::DOUBLE AS amount, fee::DOUBLE AS fee, any_real,
       CASE WHEN first_loaded >= TIMESTAMP '2017-03-20' THEN 'inserted'
            WHEN last_loaded < TIMESTAMP '2017-03-20' THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM exact_daily_totals
