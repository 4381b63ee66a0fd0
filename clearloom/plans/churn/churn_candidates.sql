-- uses: failed_payments, customer_scores
SELECT customer, customer_name, risk_score, count(DISTINCT payment) AS failed_transaction_count
FROM keyed_customers JOIN customer_scores USING (customer) JOIN failed_payments USING (customer)
WHERE risk_score > 0.8 AND transaction_date > '2026-04-30 00:00:00+00' AND customer_name IS NOT NULL
GROUP BY ALL
