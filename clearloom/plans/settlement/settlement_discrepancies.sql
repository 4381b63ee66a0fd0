-- uses: merge_transactions, ingest_settlement_status
SELECT transaction_id,
    CASE WHEN t.status IS NULL THEN 'UNKNOWN_TRANSACTION'
        WHEN s.status IS NULL AND t.status = 'CLEARED' THEN 'UNCONFIRMED'
        WHEN t.status <> s.status THEN 'STATUS_DIFFERS'
        WHEN t.status = s.status AND (t.booking_timestamp <> s.booking_timestamp
            OR t.settlement_timestamp IS DISTINCT FROM s.settlement_timestamp) THEN 'TIME_DIFFERS'
    END AS discrepancy,
    merchant_id, amount, t.status AS transaction_status, t.settlement_timestamp AS recorded_settlement_at,
    s.status AS settlement_status, clearing_status, s.settlement_timestamp AS confirmed_settlement_at
FROM merge_transactions t FULL JOIN ingest_settlement_status s USING (transaction_id) WHERE discrepancy IS NOT NULL
