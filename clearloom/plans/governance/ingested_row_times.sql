-- uses: ingest_settlement_status, ingest_risk_scores, ingest_kyc_verdicts
-- When each ingested row's retention period began, and a null time that keeps an empty table in reports.
SELECT 'settlement_status' AS table_name, 2555 AS retention_days,
    unnest(list_append(list(booking_timestamp), NULL)) AS began FROM ingest_settlement_status
UNION ALL SELECT 'kyc_verdicts', 3650, unnest(list_append(list(verified_at), NULL)) FROM ingest_risk_scores
UNION ALL SELECT 'identity_verdicts', 3650, unnest(list_append(list(coalesce(approved_at, published_at)), NULL))
FROM kyc_messages SEMI JOIN ingest_kyc_verdicts USING (partition_id, message_offset)
