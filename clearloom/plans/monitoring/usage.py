"""Data product usage metrics computed from the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    min_by,
    struct,
    when,
)

from clearloom.clock import HOUR, MINUTE
from clearloom.functions.numbers import coalesce_zero
from clearloom.functions.times import elapsed, utc_day
from clearloom.plans.governance.access import EXTERNAL_ANALYST
from clearloom.products import get_sla_target
from clearloom.sources.audit import is_query, requests, succeeded

_VOLUME_COLUMNS = ("rows_scanned", "rows_returned")
_APPROVAL_STATUSES = ("approved", "denied", "pending")


def aggregate_daily_usage(audit_log: DataFrame) -> DataFrame:
    """Aggregate queries per product and day. Pre-aggregating by user lets ``min_by`` find the top consumer."""
    queries = requests(
        audit_log.filter(is_query()),
        "data_product_id",
        utc_day("requested_at").alias("usage_day"),
        "user_id",
        (col("status") == "denied").alias("denied"),
        (col("data_classification") == "pii").alias("personal"),
        *_VOLUME_COLUMNS,
    )
    usage_by_user = queries.groupBy("data_product_id", "usage_day", "user_id").agg(
        count("*").alias("query_count"),
        count_if("denied").alias("denied_count"),
        count_if("personal").alias("pii_query_count"),
        *(coalesce_zero(F.sum(name)).alias(name) for name in _VOLUME_COLUMNS),
    )
    return usage_by_user.groupBy("data_product_id", "usage_day").agg(
        *(
            F.sum(name).alias(name)
            for name in ("query_count", "denied_count", "pii_query_count")
        ),
        (F.sum("pii_query_count") / F.sum("query_count")).alias("pii_share"),
        count("*").alias("user_count"),
        *(F.sum(name).alias(name) for name in _VOLUME_COLUMNS),
        min_by("user_id", struct(-col("rows_scanned"), "user_id")).alias("top_user"),
    )


def summarize_masked_column_access(audit_log: DataFrame) -> DataFrame:
    """Count requests and users per masked column. Pre-aggregating by user avoids three distinct counts."""
    column_accesses = requests(
        audit_log.filter(is_query() & succeeded()),
        "data_table",
        "user_id",
        "requested_at",
        (col("user_role") == EXTERNAL_ANALYST).alias("external"),
        explode("columns_masked").alias("column_name"),
    )
    return (
        column_accesses.groupBy("data_table", "column_name", "user_id")
        .agg(
            count("*").alias("requests"),
            bool_or("external").alias("external"),
            F.max("requested_at").alias("last"),
        )
        .groupBy("data_table", "column_name")
        .agg(
            F.sum("requests").alias("request_count"),
            count("*").alias("user_count"),
            count_if("external").alias("external_user_count"),
            F.max("last").alias("last_access"),
        )
    )


def summarize_approvals(audit_log: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each product's approval requests against its SLA. Overdue requests are reported, never auto-approved."""
    approval_requests = requests(
        audit_log.filter(col("approval").isNotNull()),
        "data_product_id",
        "requested_at",
        "approval.status",
        "approval.decided_at",
    )
    status = col("status")
    sla_hours = get_sla_target("approval_hours")
    approved_at = when(status == "approved", col("decided_at"))
    return approval_requests.groupBy("data_product_id").agg(
        count("*").alias("submitted"),
        *(count_if(status == name).alias(name) for name in _APPROVAL_STATUSES),
        avg(elapsed("requested_at", approved_at, MINUTE)).alias("avg_approval_minutes"),
        avg(
            (elapsed("requested_at", approved_at, HOUR) <= sla_hours).cast("int")
        ).alias("within_sla_share"),
        count_if(
            (status == "pending") & (elapsed("requested_at", as_of, HOUR) > sla_hours)
        ).alias("overdue"),
    )
