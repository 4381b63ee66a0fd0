-- uses: key_padding
-- Customers with their normalized keys and IRI.
SELECT customers.*,
    regexp_replace(lower(email), padding, '', 'g') AS email_key,
    regexp_replace(lower(kyc_id), padding, '', 'g') AS kyc_key,
    'https://example.org/customer#' || left(sha256(email_key || '|' || kyc_key), 8) AS customer
FROM customers, key_padding
