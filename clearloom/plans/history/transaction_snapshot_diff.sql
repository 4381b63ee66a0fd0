-- uses: current_transactions
WITH earlier AS (
    SELECT * EXCLUDE (record_id, batch_id, ingest_timestamp)
    FROM raw_transactions WHERE ingest_timestamp <= '2026-04-25 10:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC, record_id DESC) = 1
        AND NOT is_deleted
),
later AS (SELECT * EXCLUDE (record_id, batch_id, ingest_timestamp) FROM current_transactions)
SELECT transaction_id,
    CASE WHEN a.status IS NULL THEN 'added' WHEN b.status IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.amount AS old_amount, b.amount AS new_amount, a.status AS old_status, b.status AS new_status,
    (coalesce(b.amount, 0) - coalesce(a.amount, 0))::DECIMAL(16, 2) AS amount_delta
FROM (FROM earlier EXCEPT FROM later) a FULL JOIN (FROM later EXCEPT FROM earlier) b USING (transaction_id)
