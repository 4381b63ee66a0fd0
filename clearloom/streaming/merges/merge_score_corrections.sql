-- uses: current_scores
SELECT transaction_id, record_id, account_id, fraud_score, risk_level, reasons, evaluated_at FROM current_scores
