"""Interval join of transaction messages with score messages published around the same time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from clearloom.clock import MINUTE
from clearloom.functions.risk import fraud_decision
from clearloom.functions.times import floor_time, shift_time
from clearloom.sources.schemas import PUBLICATION_ORDER

MAX_SCORE_DELAY = 10 * MINUTE


def union_events(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """Union transaction and score messages into one stream. Only scores have a non-null ``fraud_score``."""
    return transactions.select(
        *PUBLICATION_ORDER, "transaction_id", "merchant_id", "amount"
    ).unionByName(
        scores.select(
            *PUBLICATION_ORDER, "transaction_id", "fraud_score", "risk_level"
        ),
        allowMissingColumns=True,
    )


def decide(events: DataFrame, apart: timedelta = MAX_SCORE_DELAY) -> DataFrame:
    """Return a fraud decision for each transaction and score with the same id, published within ``apart``.

    At least one of the two must be flagged ``is_new``. The join key includes a time bucket of ``2 * apart``,
    and each score is exploded into both buckets that it can match. This mitigates skew: an id that recurs all
    day is spread over many tasks and compared only with events close in time.
    """
    is_score = col("fraud_score").isNotNull()
    transactions = events.filter(~is_score)
    scores = events.filter(is_score)
    bucket_size = 2 * apart
    candidate_buckets = (
        floor_time(shift_time("published_at", offset), bucket_size)
        for offset in (-apart, apart)
    )
    left = transactions.select(
        col("partition_id").alias("transaction_partition"),
        col("message_offset").alias("transaction_offset"),
        "transaction_id",
        "merchant_id",
        "amount",
        "published_at",
        "is_new",
        floor_time("published_at", bucket_size).alias("slot"),
    )
    right = scores.select(
        col("partition_id").alias("score_partition"),
        col("message_offset").alias("score_offset"),
        col("transaction_id").alias("scored_id"),
        "fraud_score",
        fraud_decision("risk_level").alias("decision"),
        col("published_at").alias("scored_at"),
        col("is_new").alias("score_is_new"),
        explode(array(*candidate_buckets)).alias("score_slot"),
    )
    published_at = col("published_at")
    join_condition = (
        (col("transaction_id") == col("scored_id"))
        & (col("slot") == col("score_slot"))
        & col("scored_at").between(published_at - apart, published_at + apart)
        & (col("is_new") | col("score_is_new"))
    )
    return left.join(right, join_condition).select(
        "transaction_partition",
        "transaction_offset",
        "score_partition",
        "score_offset",
        "transaction_id",
        "merchant_id",
        "amount",
        "fraud_score",
        "decision",
    )
