-- uses: accounts_graph, transactions_graph, risk_graph
FROM accounts_graph UNION ALL FROM transactions_graph UNION ALL FROM risk_graph
