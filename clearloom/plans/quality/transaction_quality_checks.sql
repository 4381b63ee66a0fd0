-- uses: transaction_verdicts
SELECT rule_name, count(*) FILTER (NOT broken) AS passed, count(*) FILTER (broken) AS failed,
    passed * 100e0 / count(*) AS pass_pct,
    CASE WHEN pass_pct < 99 THEN 'critical' WHEN pass_pct < 99.5 THEN 'warning' ELSE 'ok' END AS state
FROM transaction_verdicts GROUP BY rule_name
