-- uses: whale_cases, best_threshold
SELECT model_type, stage,
       unnest(['non_whale', 'non_whale', 'whale', 'whale']) AS actual,
       unnest(['non_whale', 'whale', 'non_whale', 'whale']) AS predicted,
       threshold,
       unnest([
           count(*) FILTER (NOT whale AND score <= threshold),
           count(*) FILTER (NOT whale AND score > threshold),
           count(*) FILTER (whale AND score <= threshold),
           count(*) FILTER (whale AND score > threshold)
       ]) AS user_count
FROM whale_cases
JOIN (
    SELECT model_type, unnest(['default', 'tuned']) AS stage, unnest([0.5, threshold]) AS threshold
    FROM best_threshold
) USING (model_type)
GROUP BY model_type, stage, threshold
