SELECT counterparty_id, counterparty_name, p.status, count(*) AS transaction_count,
    sum(amount)::DECIMAL(25, 2) AS total_amount, avg(amount) AS avg_amount,
    min(transaction_date) AS oldest_transaction, max(transaction_date) AS newest_transaction
FROM payments p LEFT JOIN counterparties USING (counterparty_id) GROUP BY ALL
