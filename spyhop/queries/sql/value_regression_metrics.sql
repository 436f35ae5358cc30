WITH cases AS (
    SELECT model_type, class_prediction AS predicted,
           CASE WHEN isfinite(reg_label) THEN trunc(reg_label) ELSE 0 END AS actual
    FROM prediction_log
    JOIN user_labels USING (user_id)
    WHERE topic_type = 'clv_amount' AND isfinite(class_prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_type, user_id ORDER BY report_date DESC, class_prediction DESC
    ) = 1
)
SELECT model_type, count(*) AS case_count, sqrt(avg((predicted - actual) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT actual) > 1
            THEN 1 - sum((predicted - actual) ** 2) / sum((actual - centre) ** 2) END AS r2
FROM (SELECT *, avg(actual) OVER (PARTITION BY model_type) AS centre FROM cases)
GROUP BY model_type
