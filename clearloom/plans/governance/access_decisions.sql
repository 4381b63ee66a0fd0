SELECT DISTINCT request_id,
    (request_action = 'read' AND user_role IN ('internal-analyst', 'fraud-team') AND data_classification = 'public'
        AND requires_approval IS NOT TRUE) IS TRUE AS allowed,
    (request_action = 'write' OR data_classification IN ('pii', 'confidential')) IS TRUE AS needs_approval,
    (user_role = 'external-analyst' AND list_has_any(columns_requested, ['account_id', 'account_holder_name']))
        IS TRUE AS mask_pii
FROM audit_log
