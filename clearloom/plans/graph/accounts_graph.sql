-- uses: keyed_customers, keyed_accounts
SELECT DISTINCT 'accounts' AS graph, subject, term[1] AS predicate, term[2] AS object, term[3] AS datatype
FROM (
    SELECT customer AS subject, unnest([
        ['rdf:type', 'Customer', '@id'],
        ['customerName', customer_name, 'xsd:string'],
        ['customerEmail', lower(email), 'xsd:string'],
        ['customerStatus', status, 'xsd:string'],
        ['sourceSystem', 'accounts', 'xsd:string'],
        ['sourceIngestionTime', '2026-05-30T12:00:00', 'xsd:dateTime']
    ]) AS term FROM keyed_customers
    UNION ALL
    SELECT account AS subject, unnest([
        ['rdf:type', 'Account', '@id'],
        ['accountId', account_id, 'xsd:string'],
        ['accountBalance', balance::VARCHAR, 'xsd:decimal'],
        ['accountStatus', status, 'xsd:string'],
        ['accountType', account_type, 'xsd:string'],
        ['accountOwner', customer, '@id'],
        ['sourceSystem', 'accounts', 'xsd:string'],
        ['sourceIngestionTime', '2026-05-30T12:00:00', 'xsd:dateTime']
    ]) AS term FROM keyed_accounts SEMI JOIN keyed_customers USING (email_key, kyc_key)
)
WHERE subject IS NOT NULL AND term[2] IS NOT NULL
