-- uses: transaction_messages
SELECT * EXCLUDE (partition_id, message_offset, published_at, body), published_at, partition_id, message_offset
FROM transaction_messages
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, account_id, account_holder_name, amount, currency, merchant_id,
        merchant_category_code, booking_timestamp, settlement_timestamp, transaction_type, status
    ORDER BY published_at, partition_id, message_offset) = 1
