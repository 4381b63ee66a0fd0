-- uses: ticks
WITH states AS (
    FROM (SELECT DISTINCT tick_time::DATE AS valuation_day FROM ticks)
        JOIN account_updates ON last_updated::DATE <= valuation_day
    QUALIFY row_number() OVER (PARTITION BY valuation_day, account_id ORDER BY last_updated DESC, record_id DESC) = 1
),
valued AS (
    SELECT valuation_day, currency, count(*) AS account_count, sum(balance)::DECIMAL(25, 2) AS total_balance,
        if(currency = 'USD', 1, coalesce(
            (SELECT arg_max(rate, tick_time) FROM ticks
                WHERE currency_pair = currency || 'USD' AND tick_time::DATE <= valuation_day),
            (SELECT 1 / arg_max(rate, tick_time) FROM ticks
                WHERE currency_pair = 'USD' || currency AND tick_time::DATE <= valuation_day))) AS usd_rate
    FROM states GROUP BY valuation_day, currency
)
SELECT *, total_balance * usd_rate AS usd_value FROM valued
