-- uses: transaction_messages
SELECT transaction_id, account_id, merchant_id, amount, booking_timestamp, status, published_at
FROM transaction_messages
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY published_at, partition_id, message_offset) = 1
