-- uses: keyed_customers, keyed_accounts, keyed_payments, keyed_profiles
SELECT source_table, source_id, CASE WHEN customer IS NULL THEN 'null_key' ELSE 'unknown_customer' END AS reason,
    customer AS customer_iri
FROM (
    SELECT 'customer_accounts' AS source_table, account_id AS source_id, email_key, kyc_key, customer
    FROM keyed_accounts
    UNION ALL SELECT 'payments', transaction_id, email_key, kyc_key, customer FROM keyed_payments
    UNION ALL SELECT 'risk_profiles', risk_id, email_key, kyc_key, customer FROM keyed_profiles
) ANTI JOIN keyed_customers USING (email_key, kyc_key)
