"""Helpers for reading the audit log, which may contain duplicate entries for a request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clearloom.functions import ColumnOrName


def requests(audit_log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate requests, selecting only ``request_id`` and ``columns`` first to reduce shuffle size."""
    return audit_log.select("request_id", *columns).distinct()


def is_query() -> Column:
    return col("request_action") == "read"


def is_ingest_run() -> Column:
    return (col("request_action") == "write") & (col("user_role") == "ingest-service")


def succeeded() -> Column:
    return col("status") == "success"
