"""Operators over append-only tables that keep every version of a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, struct, when

from clearloom.functions import ColumnOrName

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order.

    Spark plans this as a partial and a final ``WindowGroupLimit``: each input task keeps at most ``limit``
    rows per key before the shuffle, so a hot key never overloads one task. Spark skips this optimization
    for limits above ``GROUP_LIMIT_SETTING`` (1000 by default), so an extra shuffle applies the partial limit.
    """
    if limit > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        rows = _filter_top_rows(
            rows.withColumn("_task", spark_partition_id()),
            [*keys, "_task"],
            order,
            limit,
        )
    return _filter_top_rows(rows.drop("_task"), keys, order, limit)


def _filter_top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the earliest version of each key."""
    return top_per_key(rows, keys, order, 1)


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Return the latest version of each key, if that version satisfies ``where``.

    ``where`` cannot be applied before deduplication, because that could return a superseded version.
    However, a version older than every match can neither match nor supersede a match, so those versions
    are pruned at the scan and a report on recent rows shuffles only recent versions.
    """
    descending_order = [desc(name) for name in order]
    if where is None:
        return top_per_key(rows, keys, descending_order, 1)
    lower_bound = rows.filter(where).agg(F.min(order[0])).scalar()
    return top_per_key(
        rows.filter(col(order[0]) >= lower_bound), keys, descending_order, 1
    ).filter(where)


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    is_removal: Column | None = None,
) -> DataFrame:
    """Find the keys that differ between two snapshots, each with one row per key, using null-safe equality.

    Returns the keys, the other columns as the structs ``old`` and ``new`` (null where a snapshot lacks the
    key) and ``change_type``: added, removed or changed.

    If ``is_removal`` is given, ``new_df`` is a change set holding the latest write of each key written since
    ``old_df``: missing keys are unchanged, and rows matching ``is_removal`` are deletes.
    """
    values = struct(*(name for name in old_df.columns if name not in keys))
    new_values, join_type = (
        (values, "full") if is_removal is None else (when(~is_removal, values), "right")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        old_df.select(*keys, values.alias("old"))
        .join(new_df.select(*keys, new_values.alias("new")), list(keys), join_type)
        .filter(~old.eqNullSafe(new))
        .withColumn("change_type", change_type)
    )
