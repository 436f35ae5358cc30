-- uses: leading_features
SELECT side, place::INTEGER AS place, user_id, age, trade_count, sum_amount, sum_fee, max_amount
FROM (
    SELECT 'high' AS side, row_number() OVER (ORDER BY sum_fee DESC, user_id) AS place, *
    FROM leading_features
    UNION ALL
    SELECT 'low', row_number() OVER (ORDER BY sum_fee, user_id), *
    FROM leading_features
)
WHERE place <= 5
