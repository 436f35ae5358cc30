-- uses: members, trade_aggregates
WITH cells(user_id, signup_ts, source, category, number) AS (
    SELECT user_id, signup_ts, 'country', country, 0 FROM members
    UNION ALL SELECT user_id, signup_ts, 'channel', channel, 0 FROM members
    UNION ALL SELECT user_id, signup_ts, 'signup_month', month(signup_ts)::VARCHAR, month(signup_ts)
              FROM members
),
learned AS (
    SELECT source, category
    FROM cells
    WHERE category IS NOT NULL AND signup_ts::DATE BETWEEN DATE '2016-10-01' AND DATE '2017-09-30'
    GROUP BY source, category, number
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, number, category) <= 10
),
later AS (SELECT * FROM cells WHERE signup_ts >= TIMESTAMP '2017-10-01')
SELECT user_id, source || '=' || learned.category AS feature,
       (later.category IS NOT DISTINCT FROM learned.category)::INTEGER::DOUBLE AS feature_value
FROM later
JOIN learned USING (source)
UNION ALL
SELECT user_id, later.source || ' is unknown', (learned.source IS NULL)::INTEGER
FROM later
LEFT JOIN learned ON learned.source = later.source AND learned.category = later.category
UNION ALL
SELECT user_id, unnest(['trade_count', 'sum_fee', 'mean_amount']),
       unnest([trade_count, sum_fee, mean_amount])
FROM trade_aggregates
SEMI JOIN later USING (user_id)
