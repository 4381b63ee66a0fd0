SELECT customer_email, customer_kyc_id, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (status = 'executed') AS executed_count,
    count(*) FILTER (status = 'pending') AS pending_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM payments GROUP BY ALL
