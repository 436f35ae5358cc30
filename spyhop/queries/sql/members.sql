SELECT *, CAST(date_trunc('month', signup_ts) AS DATE) AS cohort_start
FROM app_users
WHERE signup_ts IS NOT NULL
