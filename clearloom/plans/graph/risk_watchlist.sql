-- uses: keyed_profiles, keyed_customers
SELECT DISTINCT levelled.risk_profile, lower(email) AS customer_email, levelled.risk_level, scored.risk_score,
    flagged.fraud_flags_count, dated.last_review_date
FROM keyed_profiles levelled
    JOIN keyed_profiles scored ON scored.risk_profile = levelled.risk_profile AND scored.risk_score IS NOT NULL
    JOIN keyed_profiles linked ON linked.risk_profile = levelled.risk_profile
    JOIN keyed_customers known ON known.customer = linked.customer
    LEFT JOIN keyed_profiles flagged
        ON flagged.risk_profile = levelled.risk_profile AND flagged.fraud_flags_count IS NOT NULL
    LEFT JOIN keyed_profiles dated ON dated.risk_profile = levelled.risk_profile AND dated.last_review_date IS NOT NULL
WHERE levelled.risk_level IN ('HIGH', 'CRITICAL')
