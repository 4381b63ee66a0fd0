SELECT customer_email, customer_kyc_id, date_trunc('hour', transaction_date) AS transaction_hour,
    count(*) AS transactions_per_hour, sum(amount)::DECIMAL(25, 2) AS total_amount_per_hour,
    max(amount) AS max_amount, count(DISTINCT counterparty_id) AS unique_counterparties
FROM payments GROUP BY ALL HAVING count(*) > 3
