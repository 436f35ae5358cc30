SELECT topic_type, model_type, user_id,
       min(report_date) OVER (PARTITION BY topic_type, model_type, user_id) AS first_report_date,
       report_date, class_prediction
FROM prediction_log
WHERE isfinite(class_prediction)
QUALIFY row_number() OVER (
    PARTITION BY topic_type, model_type, user_id ORDER BY report_date DESC, class_prediction DESC
) = 1
