WITH samples AS (
    SELECT topic, date_trunc('minute', published_at) AS slot,
        max(date_diff('microsecond', published_at, read_at)) / 1e6 AS seconds,
        seconds > if(topic LIKE 'market-%', 30, 60) AS breaches
    FROM topic_messages GROUP BY 1, 2
),
numbered AS (SELECT *, count(*) FILTER (NOT breaches) OVER (PARTITION BY topic ORDER BY slot) AS episode FROM samples)
SELECT topic, min(slot) AS first_minute, max(slot) AS last_minute, count(*) AS sample_count,
    max(seconds) AS peak_lag_seconds
FROM numbered WHERE breaches GROUP BY topic, episode HAVING last_minute >= first_minute + INTERVAL 5 MINUTES
