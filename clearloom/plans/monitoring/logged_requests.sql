-- The audit log with every request once.
SELECT DISTINCT * FROM audit_log
