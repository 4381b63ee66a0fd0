-- uses: transaction_messages, ingest_risk_scores, ingest_kyc_verdicts
WITH booked AS (
    SELECT transaction_id, account_id, amount, status, booking_timestamp FROM transaction_messages
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
),
checked AS (
    SELECT booked.*, verified_at AS checked_at,
        [if(sanctions_match, 'SANCTIONS_MATCH', NULL), if(aml_flag, 'AML_FLAG', NULL)] AS raised
    FROM booked JOIN ingest_risk_scores USING (account_id) WHERE verified_at <= booking_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY booked.transaction_id ORDER BY verified_at DESC, partition_id DESC, message_offset DESC) = 1
    UNION ALL
    SELECT booked.*, published_at,
        [if(kyc_status <> 'APPROVED', 'KYC_NOT_APPROVED', if(expires_at <= booking_timestamp, 'KYC_EXPIRED', NULL))]
    FROM booked JOIN (FROM kyc_messages SEMI JOIN ingest_kyc_verdicts USING (partition_id, message_offset))
        USING (account_id)
    WHERE published_at <= booking_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
)
SELECT transaction_id, unnest(list_distinct(raised)) AS finding, * EXCLUDE (transaction_id, raised) FROM checked
