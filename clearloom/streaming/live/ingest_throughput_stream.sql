-- uses: validated_messages
SELECT topic, window_start, count(*) AS record_count, count(reason) AS error_count,
    record_count / 300 AS records_per_second, error_count / 300 AS errors_per_second,
    error_count / record_count AS error_ratio, error_ratio > 0.005 AS alert
FROM (
    SELECT topic, reason, date_trunc('minute', published_at) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM validated_messages
)
GROUP BY topic, window_start
