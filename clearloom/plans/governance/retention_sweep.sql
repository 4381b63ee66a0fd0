SELECT table_name, retention_days, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS expired_rows,
    min(moment) FILTER (kept) AS oldest_kept
FROM (
    SELECT *, moment >= TIMESTAMPTZ '2026-05-30 12:00:00+00' - to_hours(24 * retention_days) AS kept
    FROM (
        SELECT 'raw_transactions' AS table_name, booking_timestamp AS moment,
            CASE WHEN starts_with(transaction_id, 'test_') THEN 30
                WHEN transaction_id IN (SELECT transaction_id FROM fraud_scores WHERE risk_level = 'CRITICAL') THEN 3650
                ELSE 2555 END AS retention_days
        FROM raw_transactions
        UNION ALL SELECT 'fraud_scores', evaluated_at, 1825 FROM fraud_scores
        UNION ALL SELECT 'account_updates', last_updated, 1095 FROM account_updates
        UNION ALL SELECT 'fx_rates', tick_time, 365 FROM fx_rates
    )
)
GROUP BY ALL
