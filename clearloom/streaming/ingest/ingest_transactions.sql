-- uses: transaction_messages
-- omits: ingest_timestamp
SELECT * EXCLUDE (published_at, body) FROM transaction_messages
