"""Time travel over the append-only transaction table, based on commit time rather than booking time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, md5, xxhash64

from clearloom.functions.numbers import coalesce_zero
from clearloom.functions.times import elapsed
from clearloom.operators.timeline import with_window_columns
from clearloom.operators.versions import diff_snapshots, latest
from clearloom.sources.lake import (
    filter_committed_as_of,
    current_transactions,
    get_transaction_order,
)
from clearloom.sources.schemas import TRANSACTION_COLUMNS
from clearloom.sources.workspace import materialize


def get_snapshot_at(raw_transactions: DataFrame, as_of: datetime) -> DataFrame:
    return current_transactions(filter_committed_as_of(raw_transactions, as_of)).select(
        *TRANSACTION_COLUMNS, "record_id"
    )


def get_changes_since(raw_transactions: DataFrame, since: datetime) -> DataFrame:
    """Return the net changes between the snapshot at ``since`` and the current one, excluding reverted changes.

    Only transactions with a later commit can differ, so each version is shuffled for just one side of the diff.
    """
    snapshot = get_snapshot_at(raw_transactions, since).select(*TRANSACTION_COLUMNS)
    updates = raw_transactions.filter(col("ingest_timestamp") > since)
    latest_updates = latest(updates, ["transaction_id"], get_transaction_order(updates))
    return diff_snapshots(
        snapshot, latest_updates, ["transaction_id"], is_removal=col("is_deleted")
    ).select(
        "transaction_id",
        "change_type",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in ("amount", "status")
            for side in ("old", "new")
        ),
        (coalesce_zero("new.amount") - coalesce_zero("old.amount")).alias(
            "amount_delta"
        ),
    )


def commits(raw_transactions: DataFrame) -> DataFrame:
    """Return one row per micro-batch, with the time since the previous commit.

    The checksum is based on the sum of the row hashes. It is order-independent and, unlike XOR, detects a row
    added twice. Each column's null flag is also hashed, because Spark's hash functions skip nulls.
    """
    columns = [col(name) for name in raw_transactions.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20,0)"
    )
    batches = raw_transactions.groupBy("batch_id").agg(
        F.max("ingest_timestamp").alias("committed_at"),
        count("*").alias("row_count"),
        count_distinct("record_id").alias("record_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        F.sum("amount").alias("amount_total"),
        md5(F.sum(row_hash).cast("string")).alias("checksum"),
    )
    commit_log = materialize(batches.withColumn("table_name", lit("raw_transactions")))
    return with_window_columns(
        commit_log,
        ["table_name"],
        ["batch_id"],
        previous={"previous_commit": col("committed_at")},
    ).select(
        *batches.drop("checksum").columns,
        elapsed("previous_commit", "committed_at").alias("seconds_since_previous"),
        "checksum",
    )
