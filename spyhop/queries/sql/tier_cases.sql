SELECT model_type,
       ['low', 'medium', 'high'][coalesce(multiclass_label, 0) + 1] AS actual,
       ['low', 'medium', 'high'][class_prediction::INTEGER + 1] AS predicted
FROM prediction_log
JOIN user_labels USING (user_id)
WHERE topic_type = 'clv_tier' AND class_prediction IN (0, 1, 2)
  AND (multiclass_label IN (0, 1, 2) OR multiclass_label IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY model_type, user_id ORDER BY report_date DESC, class_prediction DESC
) = 1
