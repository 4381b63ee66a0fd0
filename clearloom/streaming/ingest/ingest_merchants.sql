-- uses: validated_messages
SELECT partition_id, message_offset, body->>'merchant_id' AS merchant_id, body->>'merchant_name' AS merchant_name,
    body->>'category' AS category, (body->>'credit_limit')::DECIMAL(15, 2) AS credit_limit
FROM validated_messages WHERE topic = 'counterparties-raw' AND reason IS NULL
