-- uses: ticks
SELECT currency_pair, stddev_samp(rate) AS volatility, min(rate) AS min_rate, max(rate) AS max_rate,
    avg(rate) AS avg_rate, (max(rate) - min(rate)) / avg(rate) AS pct_range
FROM ticks WHERE tick_time > '2026-04-30 00:00:00+00' AND tick_time < '2026-05-30 00:00:00+00' GROUP BY ALL
