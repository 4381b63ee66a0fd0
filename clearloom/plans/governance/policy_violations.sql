SELECT data_table, violation, column_name, count(DISTINCT request_id) AS request_count, max(requested_at) AS last_seen
FROM (
    SELECT *, '' AS column_name, 'short_retention' AS violation FROM audit_log WHERE table_retention_days < 365
    UNION ALL SELECT *, '', 'long_retention' FROM audit_log WHERE table_retention_days > 3650
    UNION ALL SELECT *, '', 'risk_retention' FROM audit_log
    WHERE table_retention_days < 3650 AND data_domain = 'risk_compliance'
    UNION ALL SELECT *, 'unmasked_pii' FROM (SELECT *, unnest(columns_requested) AS asked FROM audit_log)
    WHERE asked IN ('account_id', 'ssn', 'account_holder_name') AND list_contains(columns_masked, asked) IS NOT TRUE
)
GROUP BY ALL
