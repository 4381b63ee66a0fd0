SELECT transaction_id, customer_email, counterparty_id, counterparty_name, amount, p.status, transaction_date,
    CASE WHEN amount > 5000 THEN 'HIGH_AMOUNT' ELSE 'FAILED_TXN' END AS risk_category
FROM payments p LEFT JOIN counterparties USING (counterparty_id)
WHERE amount > 5000 OR p.status = 'failed'
