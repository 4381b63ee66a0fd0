-- uses: key_padding
-- Tickets with their IRI.
SELECT support_tickets.*,
    'https://example.org/ticket#' || regexp_replace(lower(ticket_id), padding, '', 'g') AS ticket
FROM support_tickets, key_padding
