-- Each account's newest state.
SELECT * FROM account_updates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY last_updated DESC, record_id DESC) = 1
