-- uses: current_accounts
SELECT 'account' AS entity_type, account_id AS entity_id, last_updated AS last_activity FROM current_accounts
WHERE status = 'CLOSED' AND last_updated < TIMESTAMPTZ '2026-05-30 12:00:00+00' - to_hours(24 * 1095)
UNION ALL
SELECT 'counterparty', counterparty_id, max(booking_timestamp)
FROM counterparties JOIN raw_transactions ON merchant_id = counterparty_id GROUP BY counterparty_id
HAVING max(booking_timestamp) < TIMESTAMPTZ '2026-05-30 12:00:00+00' - to_hours(24 * 730)
