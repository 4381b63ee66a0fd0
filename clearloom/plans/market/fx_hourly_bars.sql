-- uses: ticks
SELECT currency_pair, date_trunc('hour', tick_time) AS bar_start, first(rate ORDER BY tick_time) AS open_rate,
    max(rate) AS high_rate, min(rate) AS low_rate, last(rate ORDER BY tick_time) AS close_rate,
    count(*) AS tick_count
FROM ticks GROUP BY ALL
