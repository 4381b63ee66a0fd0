-- uses: transactions_graph, risk_graph, support_ticket_graph
SELECT object AS customer, graph, predicate, count(*) AS link_count, min(subject) AS first_subject
FROM (FROM transactions_graph UNION ALL FROM risk_graph UNION ALL FROM support_ticket_graph)
    ANTI JOIN keyed_customers known ON known.customer = object
WHERE predicate IN ('transactionDebtor', 'forCustomer') GROUP BY ALL
