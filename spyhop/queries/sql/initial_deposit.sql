-- uses: members
SELECT m.user_id, d.deposit_id, d.ts AS deposit_ts, d.amount AS initial_deposit, d.pay_method
FROM members m
LEFT JOIN (SELECT * FROM deposits WHERE pay_status = 'settled' AND amount IS NOT NULL) d
  ON d.user_id = m.user_id AND d.ts >= m.signup_ts AND d.ts < m.signup_ts + INTERVAL 21 DAY
QUALIFY row_number() OVER (PARTITION BY m.user_id ORDER BY d.ts, d.deposit_id) = 1
