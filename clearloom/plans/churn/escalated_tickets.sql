-- uses: keyed_tickets, keyed_customers
-- Every customer and date of each ticket IRI that was escalated.
SELECT DISTINCT ticket, customer, dated.created_date
FROM keyed_tickets escalated JOIN keyed_tickets filed USING (ticket) JOIN keyed_tickets dated USING (ticket)
    JOIN keyed_customers known ON known.customer_id = filed.customer_id
WHERE escalated.escalation_flag AND customer IS NOT NULL
