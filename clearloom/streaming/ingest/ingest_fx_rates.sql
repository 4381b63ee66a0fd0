-- uses: validated_messages
SELECT partition_id, message_offset, body->>'currency_pair' AS currency_pair, (body->>'rate')::DOUBLE AS rate,
    make_timestamptz(1000 * (body->>'timestamp')::BIGINT) AS tick_time, body->>'source' AS rate_source
FROM validated_messages WHERE topic = 'market-rates-raw' AND reason IS NULL
