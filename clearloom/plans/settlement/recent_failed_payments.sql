SELECT transaction_id, customer_email, customer_kyc_id, counterparty_id, counterparty_name, amount,
    transaction_date, created_at,
    trunc(date_diff('microsecond', transaction_date, TIMESTAMPTZ '2026-05-30 12:00:00+00') / 86400e6)::BIGINT
        AS days_since_failure
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
WHERE p.status = 'failed' ORDER BY transaction_date DESC, transaction_id LIMIT 50
