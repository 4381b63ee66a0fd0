SELECT coalesce(kyc_status, 'UNKNOWN') AS kyc_status, score_band, count(*) AS profile_count,
    count(*) FILTER (risk_score IS NOT NULL AND risk_level <> score_band) AS level_mismatch_count
FROM (
    SELECT *, CASE WHEN risk_score IS NULL THEN 'UNSCORED' WHEN risk_score < 0.25 THEN 'LOW'
        WHEN risk_score < 0.5 THEN 'MEDIUM' WHEN risk_score < 0.75 THEN 'HIGH' ELSE 'CRITICAL' END AS score_band
    FROM risk_profiles
)
GROUP BY 1, 2
