-- uses: ticks
SELECT q.currency_pair, q.tick_time, q.rate_source, q.rate, b.tick_time AS benchmark_time, b.rate AS benchmark_rate,
    abs(q.rate - b.rate) / b.rate AS deviation
FROM (SELECT * FROM ticks WHERE rate_source IS DISTINCT FROM 'benchmark') q
    ASOF JOIN (SELECT * FROM ticks WHERE rate_source = 'benchmark') b
        ON q.currency_pair = b.currency_pair AND q.tick_time > b.tick_time
WHERE abs(q.rate - b.rate) / b.rate >= 0.001
