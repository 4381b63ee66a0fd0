-- uses: core_triples, support_ticket_graph
-- The mappings give literals their declared types and subjects their class, which leaves these violations.
WITH triples AS (FROM core_triples UNION ALL FROM support_ticket_graph),
types AS (SELECT subject AS node, object AS rdf_class FROM triples WHERE predicate = 'rdf:type'),
ranges(predicate, rdf_class) AS (VALUES
    ('accountOwner', 'Customer'), ('transactionDebtor', 'Customer'), ('forCustomer', 'Customer'),
    ('transactionCreditor', 'Counterparty'))
SELECT graph, subject, predicate, object, 'undeclared' AS violation
FROM triples WHERE predicate IN ('ticketReason', 'createdDate', 'escalationFlag')
UNION ALL
SELECT graph, subject, predicate, object, 'domain' FROM support_ticket_graph WHERE predicate = 'forCustomer'
UNION ALL
SELECT graph, subject, predicate, object, 'range'
FROM triples JOIN ranges USING (predicate) ANTI JOIN types ON node = object AND types.rdf_class = ranges.rdf_class
