"""Detection of intervals in a metric series during which an alert condition held continuously."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from clearloom.functions.times import shift_time, utc_day


def find_sustained_breaches(
    samples: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    is_breach: Column,
    min_duration: timedelta,
) -> DataFrame:
    """Find runs of breaching samples that last at least ``min_duration``. Only a non-breaching sample ends a run.

    Returns the keys, ``first_time``, ``last_time``, ``sample_count`` and ``peak``. The series must have a bounded
    sampling rate, such as at most once a minute. Runs are detected per day and then merged across days, so no
    single task processes all samples of a series.
    """
    daily_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    is_normal = ~is_breach.eqNullSafe(True)
    daily_segments = (
        samples.withColumn("_day", utc_day(time_col))
        .withColumns(
            {
                "_calm": is_normal,
                "_turns": is_normal != lag(is_normal).over(daily_window),
            }
        )
        .withColumn("_piece", count_if("_turns").over(daily_window))
        .groupBy(*keys, "_day", "_piece", "_calm")
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            count("*").alias("sample_count"),
            F.max(value_col).alias("peak"),
        )
    )
    return (
        daily_segments.withColumn(
            "_episode",
            count_if("_calm").over(Window.partitionBy(*keys).orderBy("first_time")),
        )
        .filter(~col("_calm"))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("sample_count").alias("sample_count"),
            F.max("peak").alias("peak"),
        )
        .filter(col("last_time") >= shift_time("first_time", min_duration))
        .drop("_episode")
    )
