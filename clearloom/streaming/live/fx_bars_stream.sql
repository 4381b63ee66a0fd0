SELECT currency_pair, date_trunc('hour', tick_time) AS bar_start,
    first(rate ORDER BY tick_time, record_id) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
    last(rate ORDER BY tick_time, record_id) AS close_rate
FROM fx_rates WHERE rate > 0 AND ingest_timestamp <= tick_time + INTERVAL 10 MINUTES GROUP BY ALL
