-- uses: daily_transactions
SELECT * FROM daily_transactions
