"""Freshness, availability, completeness and latency metrics computed from the audit log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, percentile_approx, when

from clearloom.clock import MINUTE
from clearloom.functions.numbers import coalesce_zero, percent
from clearloom.functions.times import elapsed, utc_day
from clearloom.operators.shapes import union_with_label
from clearloom.products import get_sla_target
from clearloom.sources.audit import is_ingest_run, is_query, requests, succeeded

FRESHNESS_WARNING_PCT = 60
SLOW_P95_SECONDS = 30

# The upper bounds of the latency buckets, in seconds.
QUERY_LATENCY_BUCKETS = (1, 5, 10, 30, 60)
INGEST_LATENCY_BUCKETS = (60, 300, 600, 1800, 3600)

_PERCENTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def compute_freshness(audit_log: DataFrame, as_of: datetime) -> DataFrame:
    age_minutes = col("freshness_minutes")
    sla_minutes = col("sla_minutes")
    state = (
        when(sla_minutes.isNull(), "unknown")
        .when(age_minutes.isNull() | (age_minutes > sla_minutes), "critical")
        .when(age_minutes > sla_minutes * FRESHNESS_WARNING_PCT / 100, "warning")
        .otherwise("ok")
    )
    commit_time = when(
        succeeded() & (col("requested_at") <= as_of), col("requested_at")
    )
    return (
        audit_log.filter(is_ingest_run())
        .groupBy("data_product_id", "data_table")
        .agg(F.max(commit_time).alias("last_commit"))
        .withColumn("freshness_minutes", elapsed("last_commit", as_of, MINUTE))
        .withColumn("sla_minutes", get_sla_target("freshness_minutes"))
        .withColumn("state", state)
    )


def build_sla_scorecard(audit_log: DataFrame) -> DataFrame:
    """Compare availability (ingest success rate) and completeness (share of rows delivered by successful runs) to the SLA."""
    runs = requests(
        audit_log.filter(is_ingest_run()),
        "data_product_id",
        "status",
        "rows_scanned",
        "rows_returned",
    )
    return (
        runs.groupBy("data_product_id")
        .agg(
            count("*").alias("run_count"),
            count_if(succeeded()).alias("successful_runs"),
            coalesce_zero(F.sum(when(succeeded(), col("rows_scanned")))).alias(
                "offered"
            ),
            coalesce_zero(F.sum(when(succeeded(), col("rows_returned")))).alias(
                "delivered"
            ),
        )
        .select(
            "data_product_id",
            "run_count",
            "successful_runs",
            percent("successful_runs", "run_count").alias("availability_pct"),
            percent("delivered", "offered").alias("completeness_pct"),
            _meets_target("successful_runs", "run_count", "availability_pct").alias(
                "availability_met"
            ),
            _meets_target("delivered", "offered", "completeness_pct").alias(
                "completeness_met"
            ),
        )
    )


def compute_latency_histogram(audit_log: DataFrame) -> DataFrame:
    """Build a Prometheus-style cumulative latency histogram per request kind and product."""

    def build_histogram(kind_filter: Column, bounds: tuple[int, ...]) -> DataFrame:
        duration = col("duration_seconds")
        buckets = {**{str(bound): bound for bound in bounds}, "+Inf": float("inf")}
        return (
            requests(
                audit_log.filter(kind_filter & duration.isNotNull()),
                "data_product_id",
                duration,
            )
            .groupBy("data_product_id")
            .agg(
                *(
                    count_if(duration <= bound).alias(label)
                    for label, bound in buckets.items()
                )
            )
            .unpivot("data_product_id", None, "upper_bound", "cumulative_count")
        )

    histograms = {
        "query": build_histogram(is_query(), QUERY_LATENCY_BUCKETS),
        "ingest": build_histogram(is_ingest_run(), INGEST_LATENCY_BUCKETS),
    }
    return union_with_label(histograms, "kind")


def compute_latency_percentiles(
    audit_log: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate query latency percentiles per domain and day.

    Uses a mergeable sketch, so no task holds a full day's durations in memory. Each percentile is an
    observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    duration = col("duration_seconds")
    timed_queries = audit_log.filter(is_query() & duration.isNotNull())
    return (
        requests(
            timed_queries,
            "data_domain",
            utc_day("requested_at").alias("query_day"),
            duration,
        )
        .groupBy("data_domain", "query_day")
        .agg(
            count("*").alias("query_count"),
            percentile_approx(duration, list(_PERCENTILES.values()), accuracy).alias(
                "estimates"
            ),
            F.max(duration).alias("max_seconds"),
        )
        .select(
            "data_domain",
            "query_day",
            "query_count",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
            "max_seconds",
        )
        .withColumn("is_slow", col("p95_seconds") > SLOW_P95_SECONDS)
    )


def _meets_target(numerator: str, denominator: str, metric: str) -> Column:
    """Check whether a ratio meets the metric's SLA percentage, cross-multiplying to avoid rounding errors."""
    margin = col(numerator).cast("decimal(19,0)") * 100 - col(denominator).cast(
        "decimal(19,0)"
    ) * get_sla_target(metric)
    return when(col(denominator) > 0, margin >= 0).when(
        col(denominator) < 0, margin <= 0
    )
