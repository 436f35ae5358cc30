SELECT * REPLACE (
           CASE WHEN NOT isnan(class_prediction) THEN class_prediction END AS class_prediction,
           CASE WHEN NOT isnan(prob) THEN prob END AS prob
       ),
       count(*) OVER () AS rows_written
FROM prediction_log
WHERE topic_type = 'clv_prediction'
