-- uses: tier_cases
SELECT model_type, actual, predicted, count(c.model_type) AS user_count
FROM (
    SELECT *, unnest(['low', 'medium', 'high']) AS predicted
    FROM (SELECT DISTINCT model_type, unnest(['low', 'medium', 'high']) AS actual FROM tier_cases)
)
LEFT JOIN tier_cases c USING (model_type, actual, predicted)
GROUP BY ALL
