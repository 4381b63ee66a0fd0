-- uses: validated_messages
SELECT partition_id, message_offset, body->>'transaction_id' AS transaction_id, body->>'account_id' AS account_id,
    (body->>'fraud_score')::DOUBLE AS fraud_score, body->>'risk_level' AS risk_level,
    make_timestamptz(1000 * (body->>'evaluated_at')::BIGINT) AS evaluated_at, body->>'kyc_status' AS kyc_status,
    (body->>'sanctions_match')::BOOLEAN AS sanctions_match, (body->>'aml_flag')::BOOLEAN AS aml_flag,
    evaluated_at AS verified_at
FROM validated_messages WHERE topic = 'risk-scores-raw' AND reason IS NULL
