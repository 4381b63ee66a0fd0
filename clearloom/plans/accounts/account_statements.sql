-- uses: current_transactions, current_accounts
WITH lines AS (SELECT *, date_trunc('week', booking_timestamp)::DATE AS week_start FROM current_transactions)
SELECT account_id, week_start, row_number() OVER statement AS line_no, customer_id, customer_name, transaction_id,
    booking_timestamp, counterparty_name, transaction_type, lines.status, amount,
    (sum(if(lines.status = 'CLEARED', amount, 0)) OVER statement)::DECIMAL(25, 2) AS cleared_total,
    (SELECT last(balance ORDER BY last_updated, record_id) FROM account_updates u
        WHERE u.account_id = lines.account_id AND last_updated::DATE < week_start) AS opening_balance,
    (SELECT last(balance ORDER BY last_updated, record_id) FROM account_updates u
        WHERE u.account_id = lines.account_id AND last_updated::DATE < week_start + 7) AS closing_balance
FROM lines JOIN current_accounts USING (account_id) LEFT JOIN counterparties ON counterparty_id = merchant_id
WINDOW statement AS (PARTITION BY account_id, week_start ORDER BY booking_timestamp, transaction_id)
