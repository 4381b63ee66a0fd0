-- uses: key_padding
-- Accounts with their IRI and their owner's.
SELECT customer_accounts.*,
    regexp_replace(lower(customer_email), padding, '', 'g') AS email_key,
    regexp_replace(lower(customer_kyc_id), padding, '', 'g') AS kyc_key,
    'https://example.org/customer#' || left(sha256(email_key || '|' || kyc_key), 8) AS customer,
    'https://example.org/account#' || regexp_replace(lower(account_id), padding, '', 'g') AS account
FROM customer_accounts, key_padding
