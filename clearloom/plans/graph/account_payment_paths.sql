-- uses: keyed_customers, keyed_accounts, keyed_payments
WITH owned AS (FROM keyed_accounts SEMI JOIN keyed_customers USING (email_key, kyc_key))
SELECT DISTINCT linked.customer, account, funded.balance, payment
FROM owned linked JOIN owned funded USING (account) JOIN keyed_payments paid ON paid.customer = linked.customer
WHERE funded.balance IS NOT NULL
