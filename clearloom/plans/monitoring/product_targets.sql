-- The service levels of the data products.
FROM (VALUES
    ('transaction-feed', 5, 99.9, 100, 4),
    ('account-master', 10, 99.95, 100, 4),
    ('risk-scores', 10, 99.99, 100, 2),
    ('partner-master', 60, 99.9, 100, 8),
    ('market-feeds', 1, 99.95, 99, NULL)
) AS targets(data_product_id, sla_minutes, availability, completeness, approval_hours)
