-- uses: transaction_messages
WITH published AS (
    SELECT DISTINCT date_trunc('hour', booking_timestamp) AS booking_hour, transaction_id, 1 AS on_topic
    FROM transaction_messages
),
stored AS (
    SELECT DISTINCT date_trunc('hour', booking_timestamp) AS booking_hour, transaction_id, 1 AS in_lake
    FROM raw_transactions
)
SELECT booking_hour, count(on_topic) AS topic_count, count(in_lake) AS lake_count,
    count(*) - lake_count AS missing_in_lake, count(*) - topic_count AS missing_in_topic,
    abs(topic_count - lake_count) / nullif(topic_count, 0) AS diff_ratio, (diff_ratio < 0.001) IS TRUE AS within_ratio,
    abs(topic_count - lake_count) <= 10 AS within_ten_rows
FROM published FULL JOIN stored USING (booking_hour, transaction_id)
WHERE booking_hour >= '2026-05-30 06:00:00+00' GROUP BY booking_hour
