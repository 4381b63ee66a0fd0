-- uses: logged_requests
-- omits: p50_seconds, p95_seconds, p99_seconds, is_slow
SELECT data_domain, requested_at::DATE AS query_day, count(*) AS query_count, max(duration_seconds) AS max_seconds
FROM logged_requests WHERE request_action = 'read' AND duration_seconds IS NOT NULL GROUP BY ALL
