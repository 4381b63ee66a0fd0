-- uses: transaction_messages
SELECT DISTINCT 'table' AS origin, -1::BIGINT AS partition_id, record_id AS source_position, transaction_id, amount,
    merchant_category_code, NULL::DOUBLE AS fraud_risk_score
FROM raw_transactions
UNION ALL
SELECT 'topic', partition_id, message_offset, transaction_id, amount, coalesce(merchant_category_code, body->>'mcc'),
    CASE WHEN json_type(body, '$.fraud_risk_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(body->>'fraud_risk_score' AS DOUBLE) END
FROM transaction_messages
