-- uses: whale_cases, rolling_window_members
WITH placed AS (SELECT * FROM whale_cases JOIN rolling_window_members USING (user_id)),
tuned AS (
    SELECT model_type, score_month, tenths / 10 AS candidate, count(*) AS cases,
           sum(CASE WHEN whale AND score > tenths / 10 THEN 20 WHEN whale THEN -20
                    WHEN score > tenths / 10 THEN -5 ELSE 0 END) AS gain
    FROM (SELECT *, unnest(range(1, 10)) AS tenths FROM placed WHERE side = 'train')
    GROUP BY model_type, score_month, tenths
    QUALIFY row_number() OVER (PARTITION BY model_type, score_month ORDER BY gain DESC, tenths) = 1
),
applied AS (
    SELECT placed.*, coalesce(cases, 0) AS train_cases,
           CASE WHEN gain > 0 THEN candidate ELSE 0 END AS threshold
    FROM placed
    LEFT JOIN tuned USING (model_type, score_month)
    WHERE side = 'score'
)
SELECT *, 20 * (tp - fn) - 5 * fp AS profit
FROM (
    SELECT model_type, score_month, train_cases, threshold,
           count(*) FILTER (NOT whale AND score <= threshold) AS tn,
           count(*) FILTER (NOT whale AND score > threshold) AS fp,
           count(*) FILTER (whale AND score <= threshold) AS fn,
           count(*) FILTER (whale AND score > threshold) AS tp
    FROM applied
    GROUP BY ALL
)
