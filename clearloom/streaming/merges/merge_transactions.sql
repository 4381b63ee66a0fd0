-- uses: current_transactions, transaction_messages
SELECT * EXCLUDE (partition_id, message_offset, published_at, body),
    if(transaction_id IN (SELECT transaction_id FROM current_transactions), 'updated', 'inserted') AS merge_action
FROM transaction_messages
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
UNION ALL
SELECT * EXCLUDE (record_id, is_deleted, batch_id, ingest_timestamp), 'kept'
FROM current_transactions ANTI JOIN transaction_messages USING (transaction_id)
