SELECT topic, time_bucket(INTERVAL 5 MINUTES, published_at) AS window_start, count(*) AS message_count,
    avg(seconds) AS avg_lag_seconds, max(seconds) AS max_lag_seconds,
    CASE WHEN max(seconds) > if(topic LIKE 'market-%', 30, 60) THEN 'critical'
        WHEN max(seconds) > if(topic LIKE 'market-%', 10, 30) THEN 'warning' ELSE 'ok' END AS state
FROM (SELECT *, date_diff('microsecond', published_at, read_at) / 1e6 AS seconds FROM topic_messages) GROUP BY 1, 2
