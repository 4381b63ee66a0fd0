-- uses: key_padding
-- Counterparties with their IRI.
SELECT counterparties.*,
    'https://example.org/counterparty#' || regexp_replace(lower(counterparty_id), padding, '', 'g') AS counterparty
FROM counterparties, key_padding
