-- uses: transaction_messages
SELECT t.partition_id AS transaction_partition, t.message_offset AS transaction_offset,
    s.partition_id AS score_partition, s.message_offset AS score_offset, transaction_id, merchant_id, amount,
    (s.body->>'fraud_score')::DOUBLE AS fraud_score,
    if((s.body->>'risk_level') = 'CRITICAL', 'BLOCK', 'ALLOW') AS decision
FROM transaction_messages t JOIN validated_messages s ON transaction_id = (s.body->>'transaction_id')
WHERE s.topic = 'risk-scores-raw' AND s.reason IS NULL
    AND abs(date_diff('microsecond', t.published_at, s.published_at)) <= 600000000
