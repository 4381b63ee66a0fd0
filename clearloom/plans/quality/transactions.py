"""Quality checks for stored transactions. Each record is counted once, including old versions and deletions."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from clearloom.clock import HOUR
from clearloom.functions.numbers import percent
from clearloom.functions.times import floor_time
from clearloom.operators.rules import failed_rules, evaluate_rules, find_duplicate_keys
from clearloom.operators.shapes import union_with_label
from clearloom.operators.timeline import find_invalid_transitions
from clearloom.plans.quality.rulebook import SETTLEMENT_TRANSITIONS, transaction_rules
from clearloom.sources.lake import get_transaction_order
from clearloom.sources.warehouse import BY_BOOKING_DAY

# Pass rates, in percent, below which a rule is flagged as critical or warning.
CRITICAL_PASS_PCT, WARNING_PASS_PCT = 99, 99.5

# Tolerances for the difference between lake and topic counts: relative to the topic count, and in rows.
MAX_DIFF_RATIO, MAX_DIFF_ROWS = 0.001, 10


def run_quality_checks(raw_transactions: DataFrame) -> DataFrame:
    pass_pct = col("pass_pct")
    state = (
        when(pass_pct < CRITICAL_PASS_PCT, "critical")
        .when(pass_pct < WARNING_PASS_PCT, "warning")
        .otherwise("ok")
    )
    return (
        evaluate_rules(raw_transactions, transaction_rules(), once_per="record_id")
        .withColumn("pass_pct", percent("passed", col("passed") + col("failed")))
        .withColumn("state", state)
    )


def split(raw_transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid and invalid records, the latter with ``reasons``. Each record is shuffled only once."""
    reasons = failed_rules(transaction_rules())
    return (
        raw_transactions.filter(reasons.isNull()).distinct(),
        raw_transactions.filter(reasons.isNotNull())
        .distinct()
        .withColumn("reasons", reasons),
    )


def count_hourly_failures(raw_transactions: DataFrame) -> DataFrame:
    """Compute each rule's count and share of failures per ingest hour. Only invalid records are shuffled."""
    rules = transaction_rules()
    invalid_records = raw_transactions.filter(failed_rules(rules).isNotNull())
    invalid_records = invalid_records.withColumn(
        "check_hour", floor_time("ingest_timestamp", HOUR)
    )
    hourly_total = F.sum("failed").over(Window.partitionBy("check_hour"))
    return (
        evaluate_rules(invalid_records, rules, by=["check_hour"], once_per="record_id")
        .filter(col("failed") > 0)
        .select(
            "check_hour",
            "rule_name",
            col("failed").alias("failure_count"),
            percent("failed", hourly_total).alias("pct_of_failures"),
        )
    )


def find_duplicates(raw_transactions: DataFrame) -> DataFrame:
    duplicates = find_duplicate_keys(
        raw_transactions,
        ["transaction_id"],
        count_distinct("record_id").alias("record_count"),
    )
    return duplicates.withColumn(
        "replayed_rows", col("row_count") - col("record_count")
    )


def find_invalid_status_transitions(raw_transactions: DataFrame) -> DataFrame:
    order_by = get_transaction_order(raw_transactions)
    columns = dict.fromkeys(
        ("transaction_id", "status", "ingest_timestamp", "record_id", *order_by)
    )
    records = raw_transactions.filter(~col("is_deleted")).select(*columns)
    return find_invalid_transitions(
        records.distinct(),
        ["transaction_id"],
        order_by,
        "status",
        SETTLEMENT_TRANSITIONS,
        like=raw_transactions,
    ).select(
        "record_id",
        "transaction_id",
        col("before.status").alias("from_status"),
        col("status").alias("to_status"),
        col("ingest_timestamp").alias("changed_at"),
    )


def reconcile(
    topic_transactions: DataFrame, lake_transactions: DataFrame, since: datetime
) -> DataFrame:
    """Compare topic and lake transaction ids per booking hour, shuffling the ids only once."""
    booking_hour = floor_time("booking_timestamp", HOUR).alias("booking_hour")
    ids_by_source = {
        source: BY_BOOKING_DAY.since(df, since).select(booking_hour, "transaction_id")
        for source, df in (("topic", topic_transactions), ("lake", lake_transactions))
    }
    in_topic, in_lake = col("topic"), col("lake")
    count_diff = F.abs(col("topic_count") - col("lake_count"))
    return (
        union_with_label(ids_by_source, "side")
        .groupBy("booking_hour", "transaction_id")
        .agg(
            *(bool_or(col("side") == source).alias(source) for source in ids_by_source)
        )
        .groupBy("booking_hour")
        .agg(
            count_if(in_topic).alias("topic_count"),
            count_if(in_lake).alias("lake_count"),
            count_if(~in_lake).alias("missing_in_lake"),
            count_if(~in_topic).alias("missing_in_topic"),
        )
        .withColumn("diff_ratio", try_divide(count_diff, "topic_count"))
        .withColumn(
            "within_ratio", (col("diff_ratio") < MAX_DIFF_RATIO).eqNullSafe(True)
        )
        .withColumn("within_ten_rows", count_diff <= MAX_DIFF_ROWS)
    )
