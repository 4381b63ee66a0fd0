-- uses: validated_messages
SELECT topic, partition_id, count(*) FILTER (reason IS NULL) AS landed_count, count(reason) AS dead_count,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    last_offset - first_offset + 1 - landed_count - dead_count AS missing_offsets
FROM validated_messages GROUP BY topic, partition_id
