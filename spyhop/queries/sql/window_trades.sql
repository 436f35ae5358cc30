-- uses: observed_trades
SELECT trade_id, user_id, ts,
       CAST((epoch_us(ts) - epoch_us(signup_ts)) // 86400000000 AS INTEGER) AS day_number,
       instrument_id, amount, fee, is_real, trade_note
FROM observed_trades
