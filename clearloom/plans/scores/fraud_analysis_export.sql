-- uses: current_transactions, current_scores
SELECT transaction_id, amount, merchant_id, fraud_score,
    CASE WHEN fraud_score > 0.9 THEN 'CRITICAL' WHEN fraud_score > 0.7 THEN 'HIGH' ELSE 'LOW' END AS risk_level
FROM current_transactions JOIN current_scores USING (transaction_id)
WHERE booking_timestamp > '2026-05-23 00:00:00+00'
ORDER BY fraud_score DESC, transaction_id LIMIT 10000
