SELECT DISTINCT request_id, requested_at, user_id, user_role, data_table, data_classification, status,
    approval.decided_by,
    list_sort(list_distinct(list_filter(
        coalesce(columns_requested, []), lambda name: list_contains(columns_masked, name) IS NOT TRUE
    ))) AS columns_unmasked,
    rows_returned
FROM audit_log
WHERE request_action = 'read' AND data_classification IN ('pii', 'confidential', 'restricted')
    AND requested_at >= '2026-03-01 00:00:00+00' AND requested_at < '2026-05-30 12:00:00+00'
