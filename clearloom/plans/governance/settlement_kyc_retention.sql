-- uses: ingested_row_times
SELECT as_of, table_name, retention_days, count(*) FILTER (ends >= as_of) AS kept_rows,
    count(*) FILTER (ends >= swept_before AND ends < as_of) AS expired_rows,
    min(began) FILTER (ends >= as_of) AS oldest_kept
FROM (SELECT *, began + to_days(retention_days) AS ends FROM ingested_row_times),
    (VALUES ('-infinity'::TIMESTAMPTZ, '2033-05-28 12:00:00+00'::TIMESTAMPTZ),
        ('2033-05-28 12:00:00+00', '2036-05-28 00:00:00+00')) sweeps(swept_before, as_of)
GROUP BY ALL
