-- uses: key_padding
-- Payments with their IRI and those of both parties.
SELECT payments.*,
    regexp_replace(lower(customer_email), padding, '', 'g') AS email_key,
    regexp_replace(lower(customer_kyc_id), padding, '', 'g') AS kyc_key,
    'https://example.org/customer#' || left(sha256(email_key || '|' || kyc_key), 8) AS customer,
    'https://example.org/transaction#' || regexp_replace(lower(transaction_id), padding, '', 'g') AS payment,
    'https://example.org/counterparty#' || regexp_replace(lower(counterparty_id), padding, '', 'g') AS counterparty
FROM payments, key_padding
