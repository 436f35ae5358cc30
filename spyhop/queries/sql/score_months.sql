SELECT CAST(DATE '2016-01-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS score_month
FROM range(28) AS months(n)
