SELECT transaction_id, customer_email, customer_kyc_id, counterparty_id, counterparty_name, counterparty_type,
    amount, p.status AS transaction_status, transaction_date,
    count(*) OVER (history ROWS UNBOUNDED PRECEDING) AS customer_transaction_lifetime_count,
    count(*) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS customer_future_transaction_count,
    lag(transaction_date) OVER history AS last_transaction_date,
    date_diff('microsecond', lag(transaction_date) OVER history, transaction_date) / 3600e6
        AS hours_since_last_transaction,
    count(*) OVER (PARTITION BY counterparty_id ORDER BY transaction_date) AS counterparty_transaction_total,
    avg(amount) OVER payer AS customer_avg_amount,
    stddev_samp(amount) OVER payer AS customer_stddev_amount,
    amount > 5000 OR p.status = 'failed' AS risk_flag
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
WINDOW payer AS (PARTITION BY customer_email, customer_kyc_id),
    history AS (PARTITION BY customer_email, customer_kyc_id ORDER BY transaction_date, transaction_id)
