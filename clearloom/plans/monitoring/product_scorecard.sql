-- uses: logged_requests, product_targets
SELECT data_product_id, run_count, successful_runs, successful_runs * 100e0 / run_count AS availability_pct,
    delivered * 100e0 / offered AS completeness_pct,
    100 * successful_runs >= availability * run_count AS availability_met,
    100 * delivered >= completeness * offered AS completeness_met
FROM (
    SELECT data_product_id, count(*) AS run_count, count(*) FILTER (status = 'success') AS successful_runs,
        nullif(sum(rows_scanned) FILTER (status = 'success'), 0) AS offered,
        coalesce(sum(rows_returned) FILTER (status = 'success'), 0) AS delivered
    FROM logged_requests WHERE request_action = 'write' AND user_role = 'ingest-service' GROUP BY ALL
) LEFT JOIN product_targets USING (data_product_id)
