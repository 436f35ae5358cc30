SELECT model_type, user_id, class_prediction AS score
FROM prediction_log
WHERE topic_type = 'clv_prediction' AND class_prediction BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY model_type, user_id ORDER BY report_date DESC, class_prediction DESC
) = 1
