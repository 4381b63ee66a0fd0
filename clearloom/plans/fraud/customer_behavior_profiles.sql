SELECT customer_email, customer_kyc_id, count(*) AS total_transactions,
    count(DISTINCT counterparty_id) AS unique_counterparties, count(DISTINCT transaction_date::DATE) AS active_days,
    sum(amount)::DECIMAL(25, 2) AS total_spend, avg(amount) AS avg_transaction,
    stddev_samp(amount) AS amount_volatility, max(amount) AS max_transaction,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date,
    count(*) FILTER (status = 'failed') AS failed_transactions,
    ((20000 * failed_transactions + total_transactions) // (2 * total_transactions) * 0.01)::DECIMAL(5, 2)
        AS failure_rate
FROM payments GROUP BY customer_email, customer_kyc_id
