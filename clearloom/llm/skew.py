"""Join helpers that keep partitions balanced under key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

MAX_HOT_KEYS = 50_000
MIN_HOT_ROWS = 100
MAX_BROADCAST_IDS = 4_000_000


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with one row per key and the key's frequency in ``count_col``.

    A key is hot if it accounts for over ``1 / MAX_HOT_KEYS`` of all rows, so there are fewer than ``MAX_HOT_KEYS``
    of them. Hot keys use a broadcast join; only the remaining rows are shuffled.
    """
    total_rows = table.agg(F.sum(count_col)).first()[0] or 0
    hot_lookup_df = table.filter(
        col(count_col) > max(total_rows // MAX_HOT_KEYS, MIN_HOT_ROWS)
    )
    non_skewed_df = rows.join(broadcast(hot_lookup_df.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_lookup_df), key).unionByName(
        non_skewed_df.join(table, key, how)
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if it has few rows. Otherwise its join shuffles both sides."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
