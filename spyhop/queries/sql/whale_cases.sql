-- uses: whale_scores
SELECT model_type, user_id, score, coalesce(binaryclass_label = 1, false) AS whale
FROM whale_scores
JOIN user_labels USING (user_id)
