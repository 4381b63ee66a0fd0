SELECT transaction_id, customer_email, customer_kyc_id, transaction_date,
    count(*) OVER (history RANGE INTERVAL 24 HOURS PRECEDING) AS transaction_count_24h,
    count(*) OVER (history RANGE INTERVAL 720 HOURS PRECEDING) AS transaction_count_30d
FROM payments
WINDOW history AS (PARTITION BY customer_email, customer_kyc_id ORDER BY transaction_date)
