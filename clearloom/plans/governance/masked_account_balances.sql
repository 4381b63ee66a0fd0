SELECT DISTINCT record_id,
    CASE WHEN length(account_id) > 4 THEN account_id[:4] || '...' || sha256(account_id)[:8] ELSE '[MASKED]' END
        AS account_id,
    CASE WHEN length(customer_name) > 4 THEN customer_name[:4] || '...' || sha256(customer_name)[:8]
        ELSE '[MASKED]' END AS customer_name,
    CASE WHEN length(plain) > 4 THEN left(plain, 2) || repeat('*', length(plain) - 4) || right(plain, 2)
        ELSE '[MASKED]' END AS balance,
    currency, last_updated
FROM (SELECT *, balance::VARCHAR AS plain FROM account_updates)
