SELECT DISTINCT request_id,
    (user_role IN ('data-owner', 'admin')
        OR user_role = 'analyst' AND request_action = 'read' AND data_classification <> 'restricted'
        OR user_role = 'privacy-officer' AND request_action = 'delete' AND data_classification = 'pii'
            AND subject_id IS NOT NULL) IS TRUE AS allowed,
    CASE WHEN request_action = 'read' AND data_classification = 'restricted' THEN 2
        WHEN request_action = 'write' AND data_classification IN ('confidential', 'restricted') THEN 1
    END AS approval_hours,
    (user_role = 'contractor' AND data_domain = 'risk_compliance') IS TRUE AS escalate,
    (list_contains(columns_requested, 'card_number')
        AND coalesce(user_role, '') NOT IN ('payments-analyst', 'payments-manager')) IS TRUE AS mask_card,
    (request_action = 'read' AND data_classification IN ('pii', 'confidential', 'restricted')) IS TRUE
        AS audit_required
FROM audit_log
