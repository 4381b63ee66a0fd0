-- uses: key_padding
-- Risk profiles with their IRI and their customer's.
SELECT risk_profiles.*,
    regexp_replace(lower(customer_email), padding, '', 'g') AS email_key,
    regexp_replace(lower(customer_kyc_id), padding, '', 'g') AS kyc_key,
    'https://example.org/customer#' || left(sha256(email_key || '|' || kyc_key), 8) AS customer,
    'https://example.org/risk-profile#' || regexp_replace(lower(risk_id), padding, '', 'g') AS risk_profile
FROM risk_profiles, key_padding
