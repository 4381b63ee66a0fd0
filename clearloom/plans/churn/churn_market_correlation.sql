-- uses: keyed_payments, escalated_tickets, keyed_profiles, keyed_customers, ticks
WITH contacts AS (
    SELECT customer, happened_at::DATE AS day, bool_or(troubled) AS troubled
    FROM (
        SELECT payer.customer, dated.transaction_date AS happened_at, judged.status = 'failed' AS troubled
        FROM keyed_payments payer JOIN keyed_payments dated USING (payment) JOIN keyed_payments judged USING (payment)
        UNION ALL SELECT customer, created_date, true FROM escalated_tickets
    )
    GROUP BY ALL
),
rated AS (
    SELECT day, troubled, first(scored.risk_score ORDER BY dated.last_review_date DESC, scored.risk_score DESC) AS score
    FROM contacts JOIN keyed_profiles linked USING (customer)
        JOIN keyed_profiles scored USING (risk_profile) JOIN keyed_profiles dated USING (risk_profile)
    WHERE scored.risk_score IS NOT NULL AND dated.last_review_date::DATE <= day
        AND contacts.customer IN (SELECT customer FROM keyed_customers)
    GROUP BY contacts.customer, day, troubled
),
churn AS (SELECT day, avg(CASE WHEN troubled THEN score ELSE 0 END) AS churn_risk FROM rated GROUP BY ALL),
market AS (
    SELECT currency_pair, tick_time::DATE AS day, stddev_samp(rate) / avg(rate) AS volatility,
        unnest([0, 1, 2, 3]) AS lag_days
    FROM ticks
    GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT *, CASE WHEN abs(correlation) < 1 - 1e-9 THEN correlation * sqrt((day_count - 2) / (1 - correlation ** 2)) END
    AS t_statistic
FROM (
    SELECT currency_pair, lag_days, count(*) AS day_count, avg(volatility) AS avg_volatility,
        avg(churn_risk) AS avg_churn_risk,
        CASE WHEN count(*) >= 3 THEN nullif(corr(volatility, churn_risk), 'NaN') END AS correlation
    FROM market JOIN churn ON churn.day = market.day + lag_days GROUP BY currency_pair, lag_days
)
