-- uses: threshold_profit
SELECT model_type, support, p AS precision, r AS recall,
       coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, accuracy
FROM (
    SELECT model_type, tp + fn AS support,
           coalesce(tp / nullif(tp + fp, 0), 0) AS p,
           coalesce(tp / nullif(tp + fn, 0), 0) AS r,
           (tp + tn) / (tp + tn + fp + fn) AS accuracy
    FROM threshold_profit
    WHERE tenths = 5
)
