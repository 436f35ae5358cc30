-- uses: whale_cases
WITH points AS (
    SELECT DISTINCT model_type, dense_rank() OVER falling AS point_number, score,
           count(*) FILTER (whale) OVER falling AS tp,
           count(*) FILTER (NOT whale) OVER falling AS fp
    FROM whale_cases
    WINDOW falling AS (PARTITION BY model_type ORDER BY score DESC)
    UNION
    SELECT model_type, 0, NULL, 0, 0 FROM whale_cases
)
SELECT *,
       tp / nullif(max(tp) OVER (PARTITION BY model_type), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY model_type), 0) AS fpr
FROM points
