-- uses: transaction_verdicts
SELECT *, failure_count * 100e0 / sum(failure_count) OVER (PARTITION BY check_hour) AS pct_of_failures
FROM (
    SELECT date_trunc('hour', ingest_timestamp) AS check_hour, rule_name, count(*) AS failure_count
    FROM transaction_verdicts WHERE broken GROUP BY ALL
)
