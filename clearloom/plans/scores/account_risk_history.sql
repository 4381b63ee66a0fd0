-- uses: current_scores
WITH past AS (
    SELECT * FROM fraud_scores WHERE ingest_timestamp <= '2026-04-20 23:59:59+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY evaluated_at DESC, record_id DESC) = 1
)
SELECT transaction_id, p.account_id,
    row_number() OVER (PARTITION BY p.account_id ORDER BY p.evaluated_at, p.record_id) AS sequence_no,
    p.fraud_score, p.risk_level, p.reasons, p.evaluated_at, c.fraud_score AS current_score
FROM past p JOIN current_scores c USING (transaction_id)
WHERE p.account_id IN (SELECT account_id FROM current_scores WHERE risk_level = 'CRITICAL')
