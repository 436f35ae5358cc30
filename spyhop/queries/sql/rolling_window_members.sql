-- uses: score_months
SELECT score_month, user_id, side, range_from, range_end - 1 AS range_till
FROM (
    SELECT score_month, 'train' AS side,
           (score_month - INTERVAL 18 MONTH)::DATE AS range_from,
           (score_month - INTERVAL 6 MONTH)::DATE AS range_end
    FROM score_months
    UNION ALL
    SELECT score_month, 'score', score_month, (score_month + INTERVAL 1 MONTH)::DATE
    FROM score_months
)
JOIN app_users ON signup_ts >= range_from AND signup_ts < range_end
