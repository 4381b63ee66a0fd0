-- uses: current_accounts, current_transactions
SELECT a.account_id, customer_name, balance, count(transaction_id) AS transaction_count_7d,
    sum(amount)::DECIMAL(25, 2) AS total_spent_7d, avg(amount) AS avg_transaction_amount,
    CASE WHEN transaction_count_7d > 50 THEN 'HIGH' WHEN transaction_count_7d > 20 THEN 'MEDIUM' ELSE 'LOW' END
        AS velocity_score
FROM current_accounts a
    LEFT JOIN current_transactions t ON t.account_id = a.account_id AND booking_timestamp > '2026-05-23 12:00:00+00'
WHERE a.status = 'ACTIVE' GROUP BY a.account_id, customer_name, balance
