SELECT transaction_id, customer_email, counterparty_id, counterparty_name, amount, age / 1e6 AS seconds_pending,
    ((age + 18000000) // 36000000 * 0.01)::DECIMAL(12, 2) AS hours_pending
FROM (
    SELECT *, date_diff('microsecond', transaction_date, TIMESTAMPTZ '2026-05-30 12:00:00+00') AS age
    FROM payments WHERE status = 'pending'
) LEFT JOIN counterparties USING (counterparty_id)
WHERE age > 3600000000
