-- uses: keyed_customers, keyed_payments, keyed_profiles
SELECT DISTINCT named.customer, named.customer_name, lower(mailed.email) AS customer_email, risk_profile,
    levelled.risk_level, scored.risk_score, transaction_count
FROM keyed_profiles linked JOIN keyed_profiles levelled USING (risk_profile)
    JOIN keyed_profiles scored USING (risk_profile)
    JOIN keyed_customers named ON named.customer = linked.customer
    JOIN keyed_customers mailed ON mailed.customer = linked.customer
    JOIN (SELECT customer, count(DISTINCT payment) AS transaction_count FROM keyed_payments GROUP BY ALL) paid
        ON paid.customer = linked.customer
WHERE named.customer_name IS NOT NULL AND levelled.risk_level IS NOT NULL AND scored.risk_score IS NOT NULL
