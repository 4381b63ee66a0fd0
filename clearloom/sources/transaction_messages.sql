-- uses: validated_messages
SELECT partition_id, message_offset, published_at, body,
    body->>'transaction_id' AS transaction_id,
    body->>'account_id' AS account_id,
    body->>'account_holder_name' AS account_holder_name,
    try_cast(body->>'amount' AS DECIMAL(15, 2)) AS amount,
    body->>'currency' AS currency,
    body->>'merchant_id' AS merchant_id,
    body->>'merchant_category_code' AS merchant_category_code,
    make_timestamptz(1000 * (body->>'booking_timestamp')::BIGINT) AS booking_timestamp,
    make_timestamptz(1000 * (body->>'settlement_timestamp')::BIGINT) AS settlement_timestamp,
    body->>'transaction_type' AS transaction_type,
    body->>'status' AS status
FROM validated_messages WHERE topic = 'transactions-raw' AND reason IS NULL
