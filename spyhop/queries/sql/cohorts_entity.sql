-- uses: members, market_normalize
SELECT c.cohort_start,
       avg(close_level) AS index_mean, min(close_level) AS index_min,
       max(close_level) AS index_max, stddev_pop(close_level) AS index_std,
       avg(z) AS index_z_mean, min(z) AS index_z_min,
       max(z) AS index_z_max, stddev_pop(z) AS index_z_std
FROM (SELECT DISTINCT cohort_start FROM members) c
LEFT JOIN market_normalize q
  ON q.series_name = 'vol_main'
 AND q.quote_date >= c.cohort_start - INTERVAL 1 MONTH AND q.quote_date < c.cohort_start
GROUP BY c.cohort_start
