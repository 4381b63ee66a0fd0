-- uses: current_transactions, current_scores
SELECT transaction_id, amount, fraud_score, evaluated_at
FROM current_transactions JOIN current_scores USING (transaction_id)
WHERE booking_timestamp >= '2026-04-01 00:00:00+00' AND booking_timestamp < '2026-05-01 00:00:00+00'
    AND fraud_score > 0.9
