-- uses: whale_cases, best_threshold
WITH ranked AS (
    SELECT model_type, whale, threshold,
           rank() OVER (PARTITION BY model_type ORDER BY score)
               + (count(*) OVER (PARTITION BY model_type, score) - 1) / 2 AS by_score,
           rank() OVER (PARTITION BY model_type ORDER BY score > threshold)
               + (count(*) OVER (PARTITION BY model_type, score > threshold) - 1) / 2 AS by_decision
    FROM whale_cases
    JOIN best_threshold USING (model_type)
),
rank_sums AS (
    SELECT model_type, threshold,
           count(*) FILTER (whale) AS whales, count(*) FILTER (NOT whale) AS non_whales,
           sum(by_score) FILTER (whale) AS scores, sum(by_decision) FILTER (whale) AS decisions
    FROM ranked
    GROUP BY ALL
)
-- The area is the Mann-Whitney statistic of the whales' mid-ranks.
SELECT model_type, whales, non_whales,
       (scores - whales * (whales + 1) / 2) / nullif(whales * non_whales, 0) AS auc,
       threshold,
       (decisions - whales * (whales + 1) / 2) / nullif(whales * non_whales, 0) AS decision_auc
FROM rank_sums
