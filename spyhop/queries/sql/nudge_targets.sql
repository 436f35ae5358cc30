-- uses: whale_scores, best_threshold
SELECT model_type, user_id, score, coalesce(b.threshold, 0) AS threshold,
       coalesce(b.profitable, false) AS profitable,
       (score > 0.5)::INTEGER AS default_class,
       (score > coalesce(b.threshold, 0))::INTEGER AS nudge
FROM whale_scores
LEFT JOIN best_threshold b USING (model_type)
