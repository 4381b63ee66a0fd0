-- uses: ingest_merchants, current_transactions
WITH limits AS (
    SELECT merchant_id, merchant_name, credit_limit, 'topic' AS limit_source
    FROM ingest_merchants JOIN topic_messages USING (partition_id, message_offset) WHERE topic = 'counterparties-raw'
    QUALIFY row_number() OVER (
        PARTITION BY merchant_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
    UNION ALL
    SELECT counterparty_id, counterparty_name, credit_limit, 'table' FROM counterparties
    WHERE counterparty_id NOT IN (SELECT merchant_id FROM ingest_merchants)
)
SELECT *, (credit_limit - exposure)::DECIMAL(25, 2) AS headroom, exposure > credit_limit AS over_limit
FROM (
    SELECT limits.*, count(amount) AS pending_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS exposure
    FROM limits LEFT JOIN (FROM current_transactions WHERE status = 'PENDING') USING (merchant_id) GROUP BY ALL
)
