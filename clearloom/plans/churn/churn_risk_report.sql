-- uses: failed_payments, customer_scores
SELECT s.customer, named.customer_name, lower(mailed.email) AS customer_email, s.risk_score, levelled.risk_level,
    judged.compliance_status, count(DISTINCT payment) AS failed_transaction_count, s.risk_score AS max_risk_score,
    CASE WHEN s.risk_score > 0.95 THEN 'IMMEDIATE_OUTREACH' WHEN s.risk_score > 0.85 THEN 'ESCALATE_TO_RETENTION'
        ELSE 'MONITOR' END AS recommended_action
FROM customer_scores s JOIN keyed_profiles levelled USING (risk_profile) JOIN keyed_profiles judged USING (risk_profile)
    JOIN keyed_customers named ON named.customer = s.customer
    JOIN keyed_customers mailed ON mailed.customer = s.customer
    JOIN failed_payments f ON f.customer = s.customer
WHERE s.risk_score > 0.8 AND transaction_date > '2026-04-30 00:00:00+00' AND named.customer_name IS NOT NULL
    AND levelled.risk_level IS NOT NULL AND judged.compliance_status IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 ORDER BY 4 DESC, 1, 2, 3, 5, 6 LIMIT 50
