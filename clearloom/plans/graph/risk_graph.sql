-- uses: keyed_profiles
SELECT DISTINCT 'risk_compliance' AS graph, subject, term[1] AS predicate, term[2] AS object, term[3] AS datatype
FROM (
    SELECT risk_profile AS subject, unnest([
        ['rdf:type', 'RiskProfile', '@id'],
        ['riskProfileId', risk_id, 'xsd:string'],
        ['riskScore', risk_score::VARCHAR, 'xsd:decimal'],
        ['riskLevel', risk_level, 'xsd:string'],
        ['complianceStatus', compliance_status, 'xsd:string'],
        ['kycStatus', kyc_status, 'xsd:string'],
        ['fraudFlagsCount', fraud_flags_count::VARCHAR, 'xsd:integer'],
        ['lastReviewDate', replace(strftime(last_review_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), 'xsd:dateTime'],
        ['nextReviewDate', replace(strftime(next_review_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), 'xsd:dateTime'],
        ['reviewNotes', review_notes, 'xsd:string'],
        ['forCustomer', customer, '@id'],
        ['sourceSystem', 'risk_compliance', 'xsd:string'],
        ['sourceIngestionTime', '2026-05-30T12:00:00', 'xsd:dateTime']
    ]) AS term FROM keyed_profiles
)
WHERE subject IS NOT NULL AND term[2] IS NOT NULL
