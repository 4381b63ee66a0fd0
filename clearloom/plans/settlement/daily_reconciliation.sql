SELECT transaction_date::DATE AS settlement_date, count(*) AS total_transactions,
    count(*) FILTER (status = 'executed') AS executed,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(sum(amount) FILTER (status = 'executed'), 0)::DECIMAL(25, 2) AS executed_amount,
    coalesce(sum(amount) FILTER (status = 'pending'), 0)::DECIMAL(25, 2) AS pending_amount,
    coalesce(sum(amount) FILTER (status = 'failed'), 0)::DECIMAL(25, 2) AS failed_amount
FROM payments GROUP BY ALL
