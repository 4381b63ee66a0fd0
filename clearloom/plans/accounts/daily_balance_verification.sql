-- uses: current_transactions
WITH snapshots AS (
    SELECT account_id, last_updated::DATE AS snapshot_day, last_updated, balance FROM account_updates
    QUALIFY row_number() OVER (
        PARTITION BY account_id, last_updated::DATE ORDER BY last_updated DESC, record_id DESC) = 1
),
steps AS (
    SELECT *, lag(last_updated) OVER days AS since, balance - lag(balance) OVER days AS change
    FROM snapshots WINDOW days AS (PARTITION BY account_id ORDER BY snapshot_day)
)
SELECT s.account_id, snapshot_day, balance AS closing_balance, change::DECIMAL(25, 2) AS balance_change,
    CASE WHEN since IS NOT NULL THEN count(transaction_id) END AS settled_count,
    CASE WHEN since IS NOT NULL THEN coalesce(sum(amount), 0) END::DECIMAL(25, 2) AS settled_amount
FROM steps s
    LEFT JOIN current_transactions t ON t.account_id = s.account_id AND status = 'CLEARED'
        AND settlement_timestamp > since AND settlement_timestamp <= last_updated
GROUP BY s.account_id, snapshot_day, balance, change, since
