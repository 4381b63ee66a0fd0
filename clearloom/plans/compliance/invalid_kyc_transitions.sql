-- uses: keyed_profiles
SELECT * FROM (
    SELECT risk_id, lag(risk_id) OVER reviews AS previous_risk_id, lag(kyc_status) OVER reviews AS from_status,
        kyc_status AS to_status, last_review_date AS changed_at
    FROM keyed_profiles WHERE customer IS NOT NULL AND kyc_status IS NOT NULL AND last_review_date IS NOT NULL
    WINDOW reviews AS (PARTITION BY email_key, kyc_key ORDER BY last_review_date, risk_id)
)
WHERE from_status <> to_status AND from_status || ' > ' || to_status NOT IN (
    'NOT_STARTED > IN_PROGRESS', 'IN_PROGRESS > VERIFIED', 'IN_PROGRESS > REJECTED', 'VERIFIED > EXPIRED')
