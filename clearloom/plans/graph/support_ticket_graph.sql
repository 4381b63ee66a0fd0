-- uses: keyed_tickets, keyed_customers
SELECT DISTINCT 'risk_compliance' AS graph, subject, term[1] AS predicate, term[2] AS object, term[3] AS datatype
FROM (
    SELECT ticket AS subject, unnest([
        ['rdf:type', 'SupportTicket', '@id'],
        ['ticketReason', reason, 'xsd:string'],
        ['createdDate', replace(strftime(created_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), 'xsd:dateTime'],
        ['escalationFlag', escalation_flag::VARCHAR, 'xsd:boolean'],
        ['forCustomer', customer, '@id'],
        ['sourceSystem', 'risk_compliance', 'xsd:string'],
        ['sourceIngestionTime', '2026-05-30T12:00:00', 'xsd:dateTime']
    ]) AS term FROM keyed_tickets LEFT JOIN keyed_customers USING (customer_id)
)
WHERE subject IS NOT NULL AND term[2] IS NOT NULL
