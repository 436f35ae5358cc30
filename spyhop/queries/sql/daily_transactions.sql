-- uses: exact_daily_totals
SELECT user_id, trade_date, trade_count, amount::DOUBLE AS amount, fee::DOUBLE AS fee, any_real
FROM exact_daily_totals
