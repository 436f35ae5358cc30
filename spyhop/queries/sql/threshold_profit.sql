-- uses: whale_cases
SELECT *, 20 * (tp - fn) - 5 * fp AS profit
FROM (
    SELECT model_type, tenths::INTEGER AS tenths, tenths / 10 AS threshold,
           count(*) FILTER (NOT whale AND score <= tenths / 10) AS tn,
           count(*) FILTER (NOT whale AND score > tenths / 10) AS fp,
           count(*) FILTER (whale AND score <= tenths / 10) AS fn,
           count(*) FILTER (whale AND score > tenths / 10) AS tp
    FROM (SELECT *, unnest(range(1, 10)) AS tenths FROM whale_cases)
    GROUP BY model_type, tenths
)
