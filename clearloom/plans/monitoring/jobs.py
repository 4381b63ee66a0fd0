"""Usage and service-level reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF, MINUTE
from clearloom.plans.monitoring import lag, service_levels, usage
from clearloom.sources.tables import read_table


def product_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each data product's daily query count, PII share, rows read and top consumer."""
    return usage.aggregate_daily_usage(read_table(spark, data_dir, "audit_log"))


def masked_column_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and users for which each column was masked."""
    return usage.summarize_masked_column_access(
        read_table(spark, data_dir, "audit_log")
    )


def approval_sla_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report access request turnaround times and overdue counts for each product's owner."""
    return usage.summarize_approvals(read_table(spark, data_dir, "audit_log"), as_of)


def table_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check the time since each ingested table's last commit against its product's freshness target."""
    return service_levels.compute_freshness(
        read_table(spark, data_dir, "audit_log"), as_of
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each data product's ingestion met its availability and completeness SLAs."""
    return service_levels.build_sla_scorecard(read_table(spark, data_dir, "audit_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative histograms of query and ingest durations per data product."""
    return service_levels.compute_latency_histogram(
        read_table(spark, data_dir, "audit_log")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each domain's daily p50, p95 and p99 query latency, flagging slow days."""
    return service_levels.compute_latency_percentiles(
        read_table(spark, data_dir, "audit_log")
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per topic and five-minute window, classified as ok, warning or critical."""
    return lag.aggregate_lag_by_window(read_table(spark, data_dir, "topic_messages"))


def sustained_lag_alerts(
    spark: SparkSession, data_dir: str, hold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Report episodes in which a topic's lag stayed critical long enough to trigger an alert."""
    return lag.find_sustained_lag_episodes(
        read_table(spark, data_dir, "topic_messages"), hold
    )
