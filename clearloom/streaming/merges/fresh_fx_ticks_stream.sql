SELECT currency_pair, tick_time, record_id, rate, rate_source
FROM fx_rates WHERE tick_time > ingest_timestamp - INTERVAL 300 SECONDS
QUALIFY row_number() OVER (PARTITION BY currency_pair, tick_time ORDER BY record_id) = 1
