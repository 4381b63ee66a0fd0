SELECT record_id, transaction_id, account_id, fraud_score, evaluated_at, min(requested_at) AS late_review_at
FROM fraud_scores
    LEFT JOIN audit_log ON subject_id = transaction_id AND request_action = 'review' AND status = 'success'
        AND requested_at >= evaluated_at
WHERE fraud_score > 0.9 AND evaluated_at <= '2026-05-30 10:00:00+00'
GROUP BY record_id, transaction_id, account_id, fraud_score, evaluated_at
HAVING count(*) FILTER (requested_at <= evaluated_at + INTERVAL 2 HOURS) = 0
