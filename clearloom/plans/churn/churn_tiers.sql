-- uses: failed_payments, escalated_tickets, customer_scores
SELECT customer, risk_score, failures AS failed_transaction_count, escalations AS escalation_count,
    CASE WHEN failures >= 1 AND escalations >= 3 AND risk_score > 0.8 THEN 'CRITICAL'
        WHEN failures >= 1 AND escalations >= 3 AND risk_score BETWEEN 0.6 AND 0.8 THEN 'HIGH'
        WHEN failures >= 1 AND escalations = 2 AND risk_score > 0.8 THEN 'MEDIUM'
        WHEN failures = 0 AND escalations >= 3 AND risk_score > 0.8 THEN 'MEDIUM' END AS churn_tier
FROM (
    SELECT customer, max(risk_score) AS risk_score,
        (SELECT count(DISTINCT payment) FROM failed_payments f
            WHERE f.customer = s.customer AND transaction_date >= '2026-04-30 00:00:00+00') AS failures,
        (SELECT count(DISTINCT ticket) FROM escalated_tickets e
            WHERE e.customer = s.customer AND created_date >= '2026-04-30 00:00:00+00') AS escalations
    FROM customer_scores s GROUP BY customer
)
