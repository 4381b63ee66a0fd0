-- uses: keyed_counterparties
SELECT DISTINCT named.counterparty, named.counterparty_name, 'transactions' AS source_system,
    TIMESTAMPTZ '2026-05-30 12:00:00+00' AS ingested_at, typed.counterparty_type
FROM keyed_counterparties named
    LEFT JOIN keyed_counterparties typed
        ON typed.counterparty = named.counterparty AND typed.counterparty_type IS NOT NULL
WHERE named.counterparty_name IS NOT NULL
