SELECT table_name, rule.key AS rule_name, count(*) FILTER (rule.value IS NOT FALSE) AS passed,
    count(*) FILTER (NOT rule.value) AS failed
FROM (
    SELECT 'fraud_scores' AS table_name, unnest(map_entries(MAP {
        'valid_fraud_score': fraud_score BETWEEN 0 AND 1,
        'risk_level_matches_score': risk_level = CASE WHEN fraud_score < 0.3 THEN 'LOW'
            WHEN fraud_score < 0.7 THEN 'MEDIUM' WHEN fraud_score < 0.9 THEN 'HIGH' ELSE 'CRITICAL' END,
        'reasons_not_empty_if_high_risk': fraud_score < 0.7 OR coalesce(len(reasons), 0) > 0
    })) AS rule
    FROM (SELECT DISTINCT * FROM fraud_scores)
    UNION ALL
    SELECT 'risk_profiles', unnest(map_entries(MAP {
        'valid_risk_score': risk_score BETWEEN 0 AND 1,
        'valid_risk_level': risk_level IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'),
        'valid_compliance_status': compliance_status IN ('COMPLIANT', 'UNDER_REVIEW', 'NON_COMPLIANT', 'SUSPENDED'),
        'valid_kyc_status': kyc_status IN ('NOT_STARTED', 'IN_PROGRESS', 'VERIFIED', 'REJECTED', 'EXPIRED'),
        'valid_fraud_flags': fraud_flags_count >= 0
    }))
    FROM risk_profiles
)
GROUP BY ALL
