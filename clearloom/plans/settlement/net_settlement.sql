-- uses: current_transactions
SELECT counterparty_id, counterparty_name, settlement_period, fee_percentage, count(*) AS transaction_count,
    sum(amount)::DECIMAL(25, 2) AS gross_amount,
    round(sum(amount) * fee_percentage * 0.01, 2)::DECIMAL(25, 2) AS fees,
    round(sum(amount) * (1 - fee_percentage * 0.01), 2)::DECIMAL(25, 2) AS net_settlement
FROM counterparties JOIN current_transactions t ON merchant_id = counterparty_id
WHERE t.status = 'CLEARED' AND DATE '2026-05-30' - booking_timestamp::DATE < settlement_period
GROUP BY counterparty_id, counterparty_name, settlement_period, fee_percentage
