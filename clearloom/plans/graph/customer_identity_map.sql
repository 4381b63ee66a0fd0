-- uses: keyed_customers, keyed_accounts, keyed_payments, keyed_profiles
SELECT email_key, kyc_key, customer AS customer_iri,
    count(*) FILTER (kind = 'customer') AS customer_rows, count(*) FILTER (kind = 'account') AS account_rows,
    count(*) FILTER (kind = 'payment') AS payment_rows, count(*) FILTER (kind = 'profile') AS profile_rows,
    count(*) OVER (PARTITION BY customer) AS keys_sharing_iri
FROM (
    SELECT 'customer' AS kind, email_key, kyc_key, customer FROM keyed_customers
    UNION ALL SELECT 'account', email_key, kyc_key, customer FROM keyed_accounts
    UNION ALL SELECT 'payment', email_key, kyc_key, customer FROM keyed_payments
    UNION ALL SELECT 'profile', email_key, kyc_key, customer FROM keyed_profiles
)
WHERE customer IS NOT NULL GROUP BY email_key, kyc_key, customer
