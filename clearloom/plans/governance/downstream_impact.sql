WITH RECURSIVE writes AS (FROM audit_log WHERE request_action = 'write' AND status = 'success'),
edges AS (SELECT DISTINCT unnest(source_tables) AS source, data_table AS target FROM writes),
reached(changed_table, affected_table, distance) USING KEY (changed_table, affected_table) AS (
    SELECT DISTINCT data_table, data_table, 0 FROM writes WHERE user_role = 'ingest-service'
    UNION ALL
    SELECT DISTINCT changed_table, target, distance + 1
    FROM reached step JOIN edges ON source = affected_table
    WHERE NOT EXISTS (
        FROM recurring.reached seen WHERE seen.changed_table = step.changed_table AND seen.affected_table = target)
)
SELECT * FROM reached WHERE distance > 0
