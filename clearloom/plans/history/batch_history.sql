-- omits: checksum
SELECT *, date_diff('microsecond', lag(committed_at) OVER (ORDER BY batch_id), committed_at) / 1e6
    AS seconds_since_previous
FROM (
    SELECT batch_id, max(ingest_timestamp) AS committed_at, count(*) AS row_count,
        count(DISTINCT record_id) AS record_count, min(record_id) AS first_record_id,
        max(record_id) AS last_record_id, sum(amount)::DECIMAL(25, 2) AS amount_total
    FROM raw_transactions GROUP BY ALL
)
