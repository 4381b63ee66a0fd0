-- uses: transaction_verdicts
SELECT record_id, transaction_id, amount, status, string_agg(rule_name, ',' ORDER BY rule_name) AS reasons
FROM transaction_verdicts WHERE broken GROUP BY ALL
