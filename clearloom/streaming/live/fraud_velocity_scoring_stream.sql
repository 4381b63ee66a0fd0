-- uses: trailing_payment_counts, fraud_features
-- omits: fraud_probability, flagged
SELECT transaction_id, transaction_count_24h, transaction_count_30d, hours_since_last_transaction
FROM trailing_payment_counts JOIN fraud_features USING (transaction_id, transaction_date)
WHERE transaction_date >= '2026-05-16 00:00:00+00'
