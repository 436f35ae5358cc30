WITH closes AS (
    SELECT series_name, quote_date, close_level
    FROM market_quotes
    WHERE series_name IS NOT NULL AND quote_date IS NOT NULL AND isfinite(close_level)
    QUALIFY row_number() OVER (PARTITION BY series_name, quote_date ORDER BY quote_id DESC) = 1
)
SELECT c.series_name, c.quote_date, c.close_level,
       count(*)::INTEGER AS window_days,
       CASE WHEN count(DISTINCT p.close_level) > 1
            THEN (c.close_level - avg(p.close_level)) / stddev_pop(p.close_level) END AS z
FROM closes c
JOIN closes p
  ON p.series_name = c.series_name AND p.quote_date BETWEEN c.quote_date - 29 AND c.quote_date
GROUP BY c.series_name, c.quote_date, c.close_level
