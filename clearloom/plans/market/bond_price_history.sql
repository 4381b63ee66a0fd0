-- uses: ingest_bond_prices
WITH quotes AS (
    FROM ingest_bond_prices
    QUALIFY row_number() OVER (PARTITION BY bond_isin, price_time ORDER BY partition_id, message_offset) = 1
),
closes AS (
    SELECT *, price_time::DATE AS price_day, count(*) OVER same_day AS quote_count FROM quotes
    WINDOW same_day AS (PARTITION BY bond_isin, price_time::DATE) QUALIFY price_time = max(price_time) OVER same_day
)
SELECT bond_isin, price_day, quote_count, price_time AS close_time, price AS close_price, bond_yield AS close_yield,
    lag(price) OVER days AS previous_close_price, lag(bond_yield) OVER days AS previous_close_yield,
    partition_id, message_offset
FROM closes WINDOW days AS (PARTITION BY bond_isin ORDER BY price_day)
