SELECT * EXCLUDE (record_id, is_deleted, batch_id, ingest_timestamp), record_id
FROM raw_transactions WHERE ingest_timestamp <= '2026-05-30 10:00:00+00'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC, record_id DESC) = 1
    AND NOT is_deleted
