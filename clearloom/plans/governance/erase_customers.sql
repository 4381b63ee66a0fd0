-- uses: keyed_customers, keyed_accounts, keyed_payments, keyed_profiles
WITH ids AS (
    SELECT subject_id FROM audit_log
    WHERE request_action = 'delete' AND user_role = 'privacy-officer' AND data_classification = 'pii'
        AND status <> 'denied'
),
people AS (SELECT email_key, kyc_key FROM keyed_customers WHERE customer_id IN (FROM ids)),
stored AS (
    SELECT 'customers' AS table_name, customer_id, email_key, kyc_key FROM keyed_customers
    UNION ALL SELECT 'support_tickets', customer_id, NULL, NULL FROM support_tickets
    UNION ALL SELECT 'account_updates', customer_id, NULL, NULL FROM account_updates
    UNION ALL SELECT 'customer_accounts', NULL, email_key, kyc_key FROM keyed_accounts
    UNION ALL SELECT 'payments', NULL, email_key, kyc_key FROM keyed_payments
    UNION ALL SELECT 'risk_profiles', NULL, email_key, kyc_key FROM keyed_profiles
),
judged AS (
    SELECT table_name, EXISTS (FROM ids WHERE subject_id = customer_id)
        OR EXISTS (FROM people p WHERE p.email_key = stored.email_key AND p.kyc_key = stored.kyc_key) AS erased
    FROM stored
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased) AS rows_kept
FROM unnest(['customers', 'support_tickets', 'account_updates', 'customer_accounts', 'payments', 'risk_profiles'])
    AS names(table_name) LEFT JOIN judged USING (table_name)
GROUP BY ALL
