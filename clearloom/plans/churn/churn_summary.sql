-- uses: churn_risk_report
SELECT action AS recommended_action, count(*) AS row_count, avg(risk_score) AS avg_risk_score,
    max(risk_score) AS max_risk_score, min(risk_score) AS min_risk_score
FROM (SELECT unnest([recommended_action, 'ALL']) AS action, risk_score FROM churn_risk_report) GROUP BY ALL
