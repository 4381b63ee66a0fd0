SELECT data_table, column_name, count(DISTINCT request_id) AS request_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (user_role = 'external-analyst') AS external_user_count,
    max(requested_at) AS last_access
FROM (SELECT *, unnest(columns_masked) AS column_name FROM audit_log)
WHERE request_action = 'read' AND status = 'success' GROUP BY ALL
