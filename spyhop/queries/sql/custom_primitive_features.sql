-- uses: members, observed_trades
SELECT user_id,
       median(amount::DOUBLE) AS median_amount,
       median(fee::DOUBLE) AS median_fee,
       median(length(trade_note)::DOUBLE) AS median_note_length,
       (max(amount) - min(amount))::DOUBLE AS span_amount,
       (max(fee) - min(fee))::DOUBLE AS span_fee,
       (max(length(trade_note)) - min(length(trade_note)))::DOUBLE AS span_note_length,
       first(hour(ts) ORDER BY same_hour DESC, hour(ts))::INTEGER AS mode_hour,
       first(instrument_id ORDER BY same_instrument DESC, instrument_id) AS mode_instrument_id
FROM members
LEFT JOIN (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, hour(ts)) AS same_hour,
           count(instrument_id) OVER (PARTITION BY user_id, instrument_id) AS same_instrument
    FROM observed_trades
) USING (user_id)
GROUP BY user_id
