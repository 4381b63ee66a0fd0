"""Reconciliation of the offsets consumed during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit


def compute_offset_ranges(validated: DataFrame) -> DataFrame:
    """Compute the offset range and the landed and dead-lettered message counts per topic and partition.

    ``missing_offsets`` is positive if messages were lost, and negative if some were written twice.
    """
    first_offset = F.min("message_offset")
    last_offset = F.max("message_offset")
    return validated.groupBy("topic", "partition_id").agg(
        count_if(col("reason").isNull()).alias("landed_count"),
        count("reason").alias("dead_count"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
    )


def build_commit_records(committed: DataFrame, commit_id: str) -> DataFrame:
    """Summarize a commit's offset range and record count per topic and partition."""
    return compute_offset_ranges(committed).select(
        lit(commit_id).alias("commit_id"),
        current_timestamp().alias("committed_at"),
        "topic",
        "partition_id",
        "first_offset",
        "last_offset",
        (col("landed_count") + col("dead_count")).alias("record_count"),
    )
