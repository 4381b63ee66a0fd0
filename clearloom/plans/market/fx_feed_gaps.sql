WITH filled AS (SELECT DISTINCT currency_pair, date_trunc('minute', tick_time) AS slot FROM fx_rates),
steps AS (
    SELECT currency_pair, slot + INTERVAL 1 MINUTE AS gap_start,
        lead(slot) OVER (PARTITION BY currency_pair ORDER BY slot) AS gap_end
    FROM filled
),
days AS (SELECT currency_pair, slot::DATE AS day, count(*) AS slots FROM filled GROUP BY ALL)
SELECT s.currency_pair, gap_start, gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes,
    coalesce(slots, 0) * 100e0 / 1440 AS day_completeness_pct
FROM steps s LEFT JOIN days d ON d.currency_pair = s.currency_pair AND day = gap_start::DATE
WHERE gap_end > gap_start
