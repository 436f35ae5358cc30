-- uses: threshold_profit
SELECT model_type, tn + fp + fn + tp AS case_count,
       CASE WHEN p.profit > 0 THEN p.threshold ELSE 0 END AS threshold,
       greatest(p.profit, 0) AS profit, p.profit > 0 AS profitable
FROM threshold_profit p
QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY p.profit DESC, tenths) = 1
