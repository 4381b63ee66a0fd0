-- uses: keyed_profiles, keyed_customers
-- Every score of each profile IRI of a known customer.
SELECT DISTINCT risk_profile, linked.customer, scored.risk_score
FROM keyed_profiles linked JOIN keyed_profiles scored USING (risk_profile)
WHERE scored.risk_score IS NOT NULL AND linked.customer IN (SELECT customer FROM keyed_customers)
