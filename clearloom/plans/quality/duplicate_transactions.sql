SELECT transaction_id, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    row_count - record_count AS replayed_rows
FROM raw_transactions GROUP BY transaction_id HAVING row_count > 1
