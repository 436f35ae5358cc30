WITH cells(feature, category) AS (
    SELECT 'country', country FROM app_users
    UNION ALL SELECT 'platform', platform FROM app_users
    UNION ALL SELECT 'channel', channel FROM app_users
    UNION ALL SELECT 'landing_url', landing_url FROM app_users
),
commonest AS (
    SELECT feature,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INTEGER
               AS slot,
           category, count(*) AS user_count
    FROM cells
    WHERE category IS NOT NULL
    GROUP BY feature, category
    QUALIFY slot <= 10
)
SELECT * FROM commonest
UNION ALL
SELECT f.feature, 0, NULL,
       (SELECT count(*) FROM cells ANTI JOIN commonest USING (feature, category)
        WHERE cells.feature = f.feature)
FROM (VALUES ('country'), ('platform'), ('channel'), ('landing_url')) AS f(feature)
