-- uses: logged_requests
SELECT kind, data_product_id, upper_bound, count(*) FILTER (duration_seconds <= upper_bound::DOUBLE) AS cumulative_count
FROM (
    SELECT *, 'query' AS kind, unnest(['1', '5', '10', '30', '60', '+Inf']) AS upper_bound
    FROM logged_requests WHERE request_action = 'read'
    UNION ALL
    SELECT *, 'ingest', unnest(['60', '300', '600', '1800', '3600', '+Inf'])
    FROM logged_requests WHERE request_action = 'write' AND user_role = 'ingest-service'
)
WHERE duration_seconds IS NOT NULL GROUP BY ALL
