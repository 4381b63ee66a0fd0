-- Each transaction's last committed version, unless that version deletes it.
SELECT * FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC, record_id DESC) = 1
    AND NOT is_deleted
