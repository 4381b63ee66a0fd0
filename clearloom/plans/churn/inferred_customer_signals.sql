-- uses: failed_payments, escalated_tickets, customer_scores
SELECT DISTINCT * FROM (
    SELECT customer AS subject, unnest(['hasFailedTransaction', 'hasRiskSignal']) AS predicate, payment AS object
    FROM failed_payments
    UNION ALL SELECT customer, unnest(['hasEscalation', 'hasDissatisfactionSignal']), ticket FROM escalated_tickets
    UNION ALL SELECT customer, 'tag', 'at_risk' FROM failed_payments GROUP BY 1 HAVING count(DISTINCT payment) >= 2
    UNION ALL SELECT customer, 'tag', 'dissatisfied' FROM escalated_tickets
    GROUP BY 1 HAVING count(DISTINCT ticket) >= 3
    UNION ALL SELECT customer, 'tag', 'churn_risk' FROM customer_scores SEMI JOIN failed_payments USING (customer)
    WHERE risk_score > 0.8
)
WHERE subject IN (SELECT customer FROM keyed_customers)
