-- uses: members, observed_trades
SELECT coalesce(strftime(m.cohort_start, '%Y-%m'), 'all') AS cohort,
       count(DISTINCT m.user_id) AS user_count,
       count(DISTINCT landing_url) AS landing_urls,
       count(DISTINCT t.user_id) AS traders,
       count(DISTINCT (t.user_id, ts::DATE)) FILTER (ts IS NOT NULL) AS trader_days,
       count(DISTINCT (t.user_id, instrument_id)) FILTER (instrument_id IS NOT NULL)
           AS trader_instruments
FROM members m
LEFT JOIN observed_trades t ON t.user_id = m.user_id
GROUP BY ROLLUP (m.cohort_start)
