-- uses: current_accounts, account_messages
SELECT account_id, customer_id, customer_name, account_type, currency, balance, available_balance, status,
    opened_date, last_updated, origin
FROM (
    SELECT *, 'table' AS origin FROM current_accounts
    UNION ALL BY NAME SELECT *, 'topic' AS origin FROM account_messages
)
QUALIFY row_number() OVER (
    PARTITION BY account_id
    ORDER BY last_updated DESC, origin = 'topic' DESC, partition_id DESC, message_offset DESC) = 1
