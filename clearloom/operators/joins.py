"""Equi-joins that adaptive query execution (AQE) can split when the left side has a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

MAX_BROADCAST_BYTES = 128 * 2**20
_OVERHEAD_BYTES_PER_KEY = 64


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, with a plan that lets AQE split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just
    grouped by the join keys keeps its partitioning, which silently disables skew handling. Adding a hash of
    the keys to the join forces a shuffle on both sides, and lets the sort-merge join compare integers
    rather than long strings. Spark still broadcasts a side that it finds to be small.
    """
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("_digest", key_hash)
        .join(right.withColumn("_digest", key_hash), ["_digest", *keys], how)
        .drop("_digest")
    )


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a Boolean ``flag_col`` indicating whether the row's keys exist in ``lookup_df``. Null keys never match."""
    lookup_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return splittable_join(rows, lookup_keys, keys, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def is_broadcastable(keys: DataFrame) -> bool:
    return keys.agg(within_broadcast_size(keys.columns)).first()[0]


def within_broadcast_size(keys: Sequence[str]) -> Column:
    """Build an aggregate that checks whether the keys fit within the broadcast limit.

    It estimates their in-memory size, since stored keys may be highly compressed.
    """
    lengths = (
        coalesce(octet_length(col(name).cast("string")), lit(0)) for name in keys
    )
    return (
        coalesce(F.sum(sum(lengths, lit(_OVERHEAD_BYTES_PER_KEY))), lit(0))
        <= MAX_BROADCAST_BYTES
    )
