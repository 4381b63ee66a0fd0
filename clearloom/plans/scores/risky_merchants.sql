-- uses: current_transactions, current_scores
SELECT counterparty_id, counterparty_name, credit_limit, count(*) AS transaction_count_24h,
    sum(amount)::DECIMAL(25, 2) AS total_amount_24h, avg(fraud_score) AS avg_fraud_score
FROM counterparties c JOIN current_transactions ON merchant_id = counterparty_id
    LEFT JOIN current_scores USING (transaction_id)
WHERE c.status = 'ACTIVE' AND credit_limit > 50000 AND booking_timestamp > '2026-05-29 12:00:00+00'
GROUP BY ALL HAVING avg(fraud_score) - 0.5 > 1e-9
