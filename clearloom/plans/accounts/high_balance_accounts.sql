-- uses: current_accounts
SELECT account_id, customer_id, balance, account_type FROM current_accounts
WHERE status = 'ACTIVE' AND balance > 100000 ORDER BY balance DESC, account_id LIMIT 1000
