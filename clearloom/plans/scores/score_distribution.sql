-- uses: current_scores
SELECT fraud_score, risk_level, count(*) AS score_count
FROM current_scores WHERE evaluated_at > '2026-05-29 12:00:00+00' GROUP BY ALL
