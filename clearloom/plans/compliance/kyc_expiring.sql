-- uses: kyc_messages
SELECT account_id, customer_id, expires_at AS expiry_date,
    (expires_at::DATE - DATE '2026-05-31')::INTEGER AS days_until_expiry
FROM kyc_messages
QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY published_at DESC, partition_id DESC, message_offset DESC) = 1
    AND kyc_status = 'APPROVED' AND expires_at < '2026-06-30 00:00:00+00'
