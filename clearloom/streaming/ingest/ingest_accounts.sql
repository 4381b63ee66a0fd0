-- uses: account_messages
-- omits: ingest_timestamp
SELECT *, last_updated AS snapshot_date FROM account_messages
