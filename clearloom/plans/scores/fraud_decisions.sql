-- uses: current_transactions, current_scores
SELECT transaction_id, merchant_id, amount, fraud_score, risk_level,
    CASE WHEN risk_level = 'CRITICAL' THEN 'BLOCK' ELSE 'ALLOW' END AS decision
FROM current_transactions JOIN current_scores USING (transaction_id)
WHERE booking_timestamp > '2026-05-23 00:00:00+00' AND evaluated_at > '2026-04-30 00:00:00+00'
