-- uses: validated_messages
SELECT partition_id, message_offset, published_at,
    body->>'account_id' AS account_id,
    body->>'customer_id' AS customer_id,
    body->>'kyc_status' AS kyc_status,
    body->>'kyc_type' AS kyc_type,
    body->>'risk_profile' AS risk_profile,
    make_timestamptz(1000 * (body->>'approved_at')::BIGINT) AS approved_at,
    make_timestamptz(1000 * (body->>'expires_at')::BIGINT) AS expires_at
FROM validated_messages WHERE topic = 'kyc-verdicts-raw' AND reason IS NULL
