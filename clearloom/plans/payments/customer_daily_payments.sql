SELECT customer_email, customer_kyc_id, transaction_date::DATE AS transaction_day, count(*) AS daily_count,
    sum(amount)::DECIMAL(25, 2) AS daily_total, count(DISTINCT counterparty_id) AS unique_counterparties
FROM payments GROUP BY ALL
