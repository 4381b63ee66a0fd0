SELECT counterparty_id, counterparty_name, counterparty_type, count(*) AS total_transactions,
    count(*) FILTER (p.status = 'executed') AS successful_count,
    count(*) FILTER (p.status = 'failed') AS failed_count,
    ((20000 * failed_count + total_transactions) // (2 * total_transactions) * 0.01)::DECIMAL(5, 2) AS failure_rate,
    sum(amount)::DECIMAL(25, 2) AS total_volume, avg(amount) AS avg_amount, min(amount) AS min_amount,
    max(amount) AS max_amount, count(DISTINCT customer_email) AS unique_customers
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
GROUP BY counterparty_id, counterparty_name, counterparty_type
