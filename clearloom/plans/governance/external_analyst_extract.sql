-- uses: current_transactions, current_scores
SELECT transaction_id, coalesce(sha256(nullif(t.account_id, '')), '[MASKED]') AS account_id,
    coalesce(account_holder_name[1] || sha256(nullif(account_holder_name, '')), '[MASKED]') AS account_holder_name,
    CASE WHEN length(merchant_id) > 4 THEN merchant_id[:4] || '...' || sha256(merchant_id)[:8] ELSE '[MASKED]' END
        AS merchant_id,
    counterparty_name, '[MASKED]' AS credit_limit, amount, booking_timestamp, t.status,
    CASE WHEN risk_level = 'CRITICAL' THEN 'CRITICAL' WHEN risk_level <> 'CRITICAL' THEN 'NON_CRITICAL' END
        AS risk_level
FROM current_transactions t LEFT JOIN current_scores USING (transaction_id)
    LEFT JOIN counterparties ON counterparty_id = t.merchant_id
