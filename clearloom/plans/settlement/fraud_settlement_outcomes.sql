-- uses: current_transactions, current_scores
SELECT booking_timestamp::DATE AS booking_day,
    CASE WHEN risk_level IS NULL THEN 'UNSCORED' WHEN risk_level = 'CRITICAL' THEN 'BLOCK' ELSE 'ALLOW' END
        AS decision,
    status, count(*) AS transaction_count, sum(amount)::DECIMAL(25, 2) AS total_amount
FROM current_transactions LEFT JOIN current_scores USING (transaction_id) GROUP BY ALL
