-- uses: validated_messages
SELECT body->>'transaction_id' AS transaction_id, body->>'status' AS status,
    make_timestamptz(1000 * (body->>'booking_timestamp')::BIGINT) AS booking_timestamp,
    make_timestamptz(1000 * (body->>'settlement_timestamp')::BIGINT) AS settlement_timestamp,
    body->>'clearing_status' AS clearing_status, body->>'failure_reason' AS failure_reason
FROM validated_messages WHERE topic = 'settlement-messages' AND reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
