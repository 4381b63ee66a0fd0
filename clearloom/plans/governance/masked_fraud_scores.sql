-- uses: current_scores
SELECT transaction_id,
    CASE WHEN length(account_id) > 4 THEN account_id[:4] || '...' || sha256(account_id)[:8] ELSE '[MASKED]' END
        AS account_id,
    left(plain, 2) || repeat('*', length(plain) - 4) || right(plain, 2) AS fraud_score, risk_level, evaluated_at
FROM (SELECT *, fraud_score::VARCHAR::DECIMAL(9, 4)::VARCHAR AS plain FROM current_scores)
