-- uses: keyed_payments
SELECT *, 'transactions' AS source_system
FROM (
    SELECT customer, payment, amount, status, transaction_date
    FROM (SELECT DISTINCT payment, customer FROM keyed_payments)
        JOIN (SELECT DISTINCT payment, amount FROM keyed_payments) USING (payment)
        JOIN (SELECT DISTINCT payment, status FROM keyed_payments) USING (payment)
        JOIN (SELECT DISTINCT payment, transaction_date FROM keyed_payments) USING (payment)
)
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY transaction_date DESC, payment, status, amount) <= 20
