-- uses: logged_requests
SELECT data_product_id, usage_day, count(*) AS query_count, count(*) FILTER (status = 'denied') AS denied_count,
    count(*) FILTER (data_classification = 'pii') AS pii_query_count, pii_query_count / query_count AS pii_share,
    count(DISTINCT user_id) AS user_count, coalesce(sum(rows_scanned), 0)::BIGINT AS rows_scanned,
    coalesce(sum(rows_returned), 0)::BIGINT AS rows_returned, first(user_id ORDER BY appetite DESC, user_id) AS top_user
FROM (
    SELECT *, requested_at::DATE AS usage_day,
        sum(coalesce(rows_scanned, 0)) OVER (PARTITION BY data_product_id, requested_at::DATE, user_id) AS appetite
    FROM logged_requests WHERE request_action = 'read'
)
GROUP BY data_product_id, usage_day
