-- Every message with its payload as JSON (body) and the reason, if any, why it is not well formed.
WITH declared(topic, fields) AS (VALUES
    ('transactions-raw', ['transaction_id', 'account_id', 'account_holder_name', 'amount:money', 'currency',
        'merchant_id', 'merchant_category_code?', 'booking_timestamp:ms', 'settlement_timestamp:ms?',
        'transaction_type', 'status']),
    ('settlement-messages', ['transaction_id', 'status', 'booking_timestamp:ms', 'settlement_timestamp:ms?',
        'clearing_status?', 'failure_reason?']),
    ('accounts-raw', ['account_id', 'customer_id', 'customer_name', 'account_type', 'currency', 'balance:money',
        'available_balance:money', 'status', 'opened_date:ms', 'last_updated:ms']),
    ('risk-scores-raw', ['transaction_id', 'account_id', 'fraud_score:number', 'risk_level', 'kyc_status',
        'sanctions_match:boolean', 'aml_flag:boolean', 'evaluated_at:ms']),
    ('kyc-verdicts-raw', ['account_id', 'customer_id', 'kyc_status', 'kyc_type', 'risk_profile',
        'approved_at:ms?', 'expires_at:ms?']),
    ('counterparties-raw', ['merchant_id', 'merchant_name', 'category', 'credit_limit:money']),
    ('market-rates-raw', ['currency_pair', 'rate:number', 'timestamp:ms', 'source?']),
    ('market-prices-raw', ['bond_isin', 'price:number', 'yield:number', 'timestamp:ms'])
),
fields AS (
    SELECT topic, split_part(rtrim(field, '?'), ':', 1) AS name, split_part(rtrim(field, '?'), ':', 2) AS kind,
        NOT ends_with(field, '?') AS required
    FROM (SELECT topic, unnest(fields) AS field FROM declared)
),
parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS body
    FROM topic_messages
),
found AS (
    SELECT topic, partition_id, message_offset, kind, required,
        coalesce(json_type(body, '$.' || name), 'NULL') AS json_kind,
        json_extract_string(body, '$.' || name) AS content
    FROM parsed JOIN fields USING (topic)
),
faults AS (
    SELECT topic, partition_id, message_offset,
        bool_or(json_kind <> 'NULL' AND NOT CASE kind
            WHEN 'number' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'money' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND try_cast(content AS DECIMAL(15, 2)) IS NOT NULL
            WHEN 'ms' THEN json_kind IN ('BIGINT', 'UBIGINT')
                AND try_cast(content AS HUGEINT) BETWEEN 0 AND 253402300799999
            WHEN 'boolean' THEN json_kind = 'BOOLEAN'
            ELSE true END) AS mistyped,
        bool_or(required AND json_kind = 'NULL') AS incomplete
    FROM found GROUP BY ALL
)
SELECT parsed.*,
    CASE WHEN mistyped IS NULL THEN 'unknown_topic' WHEN body IS NULL THEN 'not_json_object'
        WHEN mistyped THEN 'wrong_type' WHEN incomplete THEN 'missing_field' END AS reason
FROM parsed LEFT JOIN faults USING (topic, partition_id, message_offset)
