-- uses: validated_messages
SELECT partition_id, message_offset, body->>'bond_isin' AS bond_isin, (body->>'price')::DOUBLE AS price,
    try_cast(body->>'yield' AS DOUBLE) AS bond_yield,
    make_timestamptz(1000 * (body->>'timestamp')::BIGINT) AS price_time
FROM validated_messages WHERE topic = 'market-prices-raw' AND reason IS NULL AND bond_yield > -1 AND bond_yield < 100
