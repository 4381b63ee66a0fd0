-- uses: current_transactions
SELECT transaction_id, amount, merchant_id, status FROM current_transactions
WHERE booking_timestamp > '2026-04-23 00:00:00+00' AND amount > 1000
ORDER BY amount DESC, transaction_id LIMIT 100
