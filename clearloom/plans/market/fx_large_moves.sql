-- uses: ticks
SELECT *, round(100 * (abs(close_rate - open_rate) / open_rate), 2) AS pct_move
FROM (
    SELECT currency_pair, date_trunc('hour', tick_time) AS bar_start, first(rate ORDER BY tick_time) AS open_rate,
        last(rate ORDER BY tick_time) AS close_rate
    FROM ticks WHERE tick_time > '2026-05-29 00:00:00+00' GROUP BY ALL
)
WHERE abs(close_rate - open_rate) / open_rate > 0.02
