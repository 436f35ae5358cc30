SELECT * REPLACE (
           CASE WHEN report_date < '2017-01-01' OR NOT isnan(class_prediction)
                THEN class_prediction END AS class_prediction,
           CASE WHEN report_date < '2017-01-01' OR NOT isnan(prob) THEN prob END AS prob
       ),
       count(*) FILTER (report_date >= '2017-01-01') OVER () AS rows_written
FROM prediction_log
