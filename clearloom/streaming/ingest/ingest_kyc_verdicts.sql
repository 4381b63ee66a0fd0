-- uses: kyc_messages
SELECT * EXCLUDE (published_at) FROM kyc_messages
WHERE (approved_at >= expires_at) IS NOT TRUE AND NOT (kyc_status = 'APPROVED' AND approved_at IS NULL)
