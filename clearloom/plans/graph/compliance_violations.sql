-- uses: risk_graph
SELECT status.subject AS risk_profile, status.object AS compliance_status, kyc.object AS kyc_status,
    level.object AS risk_level, notes.object AS review_notes
FROM risk_graph status
    LEFT JOIN risk_graph kyc ON kyc.subject = status.subject AND kyc.predicate = 'kycStatus'
    LEFT JOIN risk_graph level ON level.subject = status.subject AND level.predicate = 'riskLevel'
    LEFT JOIN risk_graph notes ON notes.subject = status.subject AND notes.predicate = 'reviewNotes'
WHERE status.predicate = 'complianceStatus' AND status.object IN ('NON_COMPLIANT', 'SUSPENDED')
