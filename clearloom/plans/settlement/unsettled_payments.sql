SELECT transaction_id, customer_email, counterparty_id, counterparty_name, amount, p.status AS transaction_status,
    transaction_date,
    date_diff('microsecond', transaction_date, TIMESTAMPTZ '2026-05-30 12:00:00+00') / 1e6
        AS seconds_since_transaction,
    trunc(seconds_since_transaction / 86400)::BIGINT AS days_pending, created_at AS loaded_at
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
WHERE p.status <> 'executed' ORDER BY transaction_date, transaction_id LIMIT 100
