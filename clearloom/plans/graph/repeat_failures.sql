-- uses: keyed_customers, keyed_payments, keyed_counterparties
SELECT payer.customer, payee.counterparty, count(DISTINCT payment) AS failure_count
FROM (SELECT DISTINCT payment, status FROM keyed_payments) failed
    JOIN (SELECT DISTINCT payment, customer FROM keyed_payments) payer USING (payment)
    JOIN (SELECT DISTINCT payment, counterparty FROM keyed_payments) payee USING (payment)
WHERE failed.status = 'failed' AND payer.customer IN (SELECT customer FROM keyed_customers)
    AND payee.counterparty IN (SELECT counterparty FROM keyed_counterparties WHERE counterparty_name IS NOT NULL)
GROUP BY ALL HAVING failure_count > 1
