SELECT record_id, transaction_id,
    lag(status) OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp, record_id) AS from_status,
    status AS to_status, ingest_timestamp AS changed_at
FROM (SELECT DISTINCT * FROM raw_transactions WHERE NOT is_deleted)
QUALIFY from_status <> status AND NOT (from_status = 'PENDING' AND status IN ('CLEARED', 'FAILED', 'REVERSED'))
