SELECT rate_source, rule.key AS rule_name, count(*) FILTER (rule.value) AS passed,
    count(*) FILTER (NOT rule.value) AS failed
FROM (
    SELECT coalesce(rate_source, 'unknown') AS rate_source, unnest(map_entries(MAP {
        'positive_rate': rate > 0,
        'recent_timestamp': abs(date_diff('microsecond', tick_time, ingest_timestamp)) < 300000000,
        'valid_currency_pair': regexp_full_match(currency_pair, '[A-Z]{6}')
    })) AS rule
    FROM (SELECT DISTINCT * FROM fx_rates)
)
GROUP BY ALL
