-- uses: logged_requests, product_targets
SELECT data_product_id, count(*) AS submitted, count(*) FILTER (approval.status = 'approved') AS approved,
    count(*) FILTER (approval.status = 'denied') AS denied, count(*) FILTER (approval.status = 'pending') AS pending,
    avg(date_diff('microsecond', requested_at, approval.decided_at) / 60e6) FILTER (approval.status = 'approved')
        AS avg_approval_minutes,
    avg((approval.decided_at <= requested_at + to_hours(approval_hours))::INTEGER)
        FILTER (approval.status = 'approved') AS within_sla_share,
    count(*) FILTER (approval.status = 'pending' AND requested_at + to_hours(approval_hours) < '2026-05-30 12:00:00+00')
        AS overdue
FROM logged_requests LEFT JOIN product_targets USING (data_product_id)
WHERE approval IS NOT NULL GROUP BY ALL
