SELECT table_name, rule.key AS rule_name, count(*) FILTER (rule.value IS NOT FALSE) AS passed,
    count(*) FILTER (NOT rule.value) AS failed
FROM (
    SELECT 'account_updates' AS table_name, unnest(map_entries(MAP {
        'positive_balance': balance >= 0,
        'available_not_greater_than_balance': available_balance <= balance,
        'valid_account_type': account_type IN ('CHECKING', 'SAVINGS', 'MONEY_MARKET'),
        'valid_status': status IN ('ACTIVE', 'INACTIVE', 'CLOSED')
    })) AS rule
    FROM (SELECT DISTINCT * FROM account_updates)
    UNION ALL
    SELECT 'counterparties', unnest(map_entries(MAP {
        'positive_credit_limit': credit_limit > 0,
        'valid_fee_percentage': fee_percentage BETWEEN 0 AND 0.5,
        'valid_settlement_period': settlement_period BETWEEN 0 AND 3,
        'mcc_format_if_merchant':
            CASE WHEN counterparty_type = 'merchant' THEN regexp_full_match(merchant_category_code, '[0-9]{4}') END
    }))
    FROM counterparties
)
GROUP BY ALL
