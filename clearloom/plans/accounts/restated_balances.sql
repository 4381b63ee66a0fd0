-- uses: current_accounts, current_transactions
SELECT a.account_id, last_updated AS snapshot_date, balance AS balance_before,
    count(transaction_id) AS adjustment_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS adjustment_total,
    (balance + adjustment_total)::DECIMAL(25, 2) AS balance_after
FROM current_accounts a
    LEFT JOIN current_transactions t ON t.account_id = a.account_id AND transaction_type = 'ADJUSTMENT'
        AND booking_timestamp > last_updated AND booking_timestamp <= '2026-05-30 12:00:00+00'
GROUP BY a.account_id, last_updated, balance
