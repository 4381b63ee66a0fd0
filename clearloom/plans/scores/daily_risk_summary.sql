-- uses: current_scores
SELECT DATE '2026-05-30' AS report_date, count(*) AS total_transactions,
    count(*) FILTER (risk_level = 'CRITICAL') AS critical_count, count(*) FILTER (risk_level = 'HIGH') AS high_count,
    ((20000 * (critical_count + high_count) + total_transactions) // nullif(2 * total_transactions, 0) * 0.01)
        ::DECIMAL(5, 2) AS pct_high_risk
FROM current_scores WHERE evaluated_at >= '2026-05-30 00:00:00+00'
