SELECT * EXCLUDE (batch_id, ingest_timestamp) REPLACE (
    CASE WHEN length(account_id) > 4 THEN account_id[:4] || '...' || sha256(account_id)[:8] ELSE '[MASKED]' END
        AS account_id,
    CASE WHEN length(account_holder_name) > 4 THEN account_holder_name[:4] || '...' || sha256(account_holder_name)[:8]
        ELSE '[MASKED]' END AS account_holder_name)
FROM raw_transactions
