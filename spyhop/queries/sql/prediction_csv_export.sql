-- uses: whale_scores, members
SELECT 'results' || cohort_start || '-' || last_day(cohort_start) AS folder,
       'clv_prediction' AS topic_type, '2018-06-01' AS report_date, model_type, user_id,
       score AS class_prediction, 0::DOUBLE AS prob
FROM whale_scores
JOIN members USING (user_id)
