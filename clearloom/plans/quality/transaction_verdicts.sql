-- One row per transaction record and rule, with whether the record breaks it.
SELECT * EXCLUDE (rule), rule.key AS rule_name, rule.value IS FALSE AS broken
FROM (
    SELECT *, unnest(map_entries(MAP {
        'positive_amount': amount > 0,
        'account_id_present': account_id IS NOT NULL,
        'valid_settlement_date': settlement_timestamp >= booking_timestamp,
        'settlement_within_3_days': settlement_timestamp <= booking_timestamp + INTERVAL 72 HOURS,
        'mcc_code_format': regexp_full_match(merchant_category_code, '[0-9]{4}'),
        'valid_status': status IN ('PENDING', 'CLEARED', 'FAILED', 'REVERSED')
    })) AS rule
    FROM (SELECT DISTINCT * FROM raw_transactions)
)
