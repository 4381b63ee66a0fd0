-- Each transaction's last evaluation.
SELECT * FROM fraud_scores
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY evaluated_at DESC, record_id DESC) = 1
