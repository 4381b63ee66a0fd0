-- Positive quotes, the first stored for each pair and instant.
SELECT * FROM fx_rates WHERE rate > 0
QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_time ORDER BY record_id) = 1
