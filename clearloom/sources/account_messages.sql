-- uses: validated_messages
SELECT partition_id, message_offset,
    body->>'account_id' AS account_id,
    body->>'customer_id' AS customer_id,
    body->>'customer_name' AS customer_name,
    body->>'account_type' AS account_type,
    body->>'currency' AS currency,
    body->>'status' AS status,
    make_timestamptz(1000 * (body->>'opened_date')::BIGINT) AS opened_date,
    make_timestamptz(1000 * (body->>'last_updated')::BIGINT) AS last_updated,
    try_cast(body->>'balance' AS DECIMAL(15, 2)) AS balance,
    try_cast(body->>'available_balance' AS DECIMAL(15, 2)) AS available_balance
FROM validated_messages WHERE topic = 'accounts-raw' AND reason IS NULL
