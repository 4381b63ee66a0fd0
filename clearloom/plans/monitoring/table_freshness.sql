-- uses: product_targets
SELECT data_product_id, data_table,
    max(requested_at) FILTER (status = 'success' AND requested_at <= '2026-05-30 12:00:00+00') AS last_commit,
    date_diff('microsecond', last_commit, TIMESTAMPTZ '2026-05-30 12:00:00+00') / 60e6 AS freshness_minutes,
    sla_minutes,
    CASE WHEN sla_minutes IS NULL THEN 'unknown'
        WHEN last_commit IS NULL OR freshness_minutes > sla_minutes THEN 'critical'
        WHEN freshness_minutes > sla_minutes * 0.6 THEN 'warning' ELSE 'ok' END AS state
FROM audit_log LEFT JOIN product_targets USING (data_product_id)
WHERE request_action = 'write' AND user_role = 'ingest-service' GROUP BY data_product_id, data_table, sla_minutes
