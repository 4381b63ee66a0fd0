WITH transactions AS (
    SELECT * FROM raw_transactions
    WHERE ingest_timestamp <= '2026-05-30 12:00:00+00' AND NOT starts_with(transaction_id, 'test_')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_timestamp DESC, record_id DESC) = 1
        AND NOT is_deleted
),
holders AS (
    SELECT * FROM account_updates WHERE ingest_timestamp <= '2026-05-30 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY last_updated DESC, record_id DESC) = 1
),
alerts AS (
    SELECT transaction_id, list(fraud_score ORDER BY evaluated_at, record_id) AS scores,
        last(account_id ORDER BY evaluated_at, record_id) AS scored_account_id,
        min(evaluated_at) FILTER (fraud_score > 0.9) AS alerted_at
    FROM fraud_scores WHERE ingest_timestamp <= '2026-05-30 12:00:00+00'
    GROUP BY transaction_id HAVING alerted_at IS NOT NULL
),
cases AS (
    SELECT date_trunc('quarter', booking_timestamp)::DATE AS quarter_start,
        coalesce(account_id, scored_account_id) AS account_id,
        count(*) AS transaction_count, sum(abs(amount))::DECIMAL(25, 2) AS total_amount,
        count(alerted_at) AS alerted_count,
        sum(abs(amount)) FILTER (alerted_at IS NOT NULL)::DECIMAL(25, 2) AS alerted_amount,
        coalesce(sum(abs(amount)) FILTER (scores[-1] > 0.9), 0)::DECIMAL(25, 2) AS standing_amount,
        coalesce(sum(abs(amount)) FILTER (alerted_at IS NOT NULL AND status = 'CLEARED'), 0)::DECIMAL(25, 2)
            AS cleared_amount,
        count(*) FILTER (scores[1] <= 0.9) AS escalated_count, count(*) FILTER (scores[-1] <= 0.9) AS withdrawn_count,
        max(list_max(scores)) AS peak_score, min(alerted_at) AS first_alert_at, max(alerted_at) AS last_alert_at
    FROM transactions LEFT JOIN alerts USING (transaction_id)
    GROUP BY 1, 2 HAVING alerted_count > 0
)
SELECT quarter_start, account_id, customer_id, customer_name, status AS account_status,
    cases.* EXCLUDE (quarter_start, account_id),
    (rank() OVER (PARTITION BY account_id ORDER BY quarter_start) - 1)::INTEGER AS earlier_cases,
    CASE WHEN standing_amount >= 5000 THEN 'FILE' WHEN withdrawn_count = alerted_count THEN 'CLOSE'
        ELSE 'MONITOR' END AS disposition
FROM cases LEFT JOIN holders USING (account_id)
