SELECT transaction_id, customer_email, customer_kyc_id, counterparty_id, counterparty_name, counterparty_type,
    amount, p.status, transaction_date, created_at AS loaded_at
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_email, customer_kyc_id ORDER BY transaction_date DESC, transaction_id) <= 100
