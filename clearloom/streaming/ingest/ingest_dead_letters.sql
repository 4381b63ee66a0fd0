-- uses: validated_messages
SELECT topic, partition_id, message_offset, published_at, payload, reason FROM validated_messages
WHERE reason IS NOT NULL
