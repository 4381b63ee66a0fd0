"""Price statistics over tick data with one row per currency pair and timestamp."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, stddev_samp

from clearloom.clock import HOUR
from clearloom.functions.times import floor_time


def volatility(ticks: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute the volatility of each pair's rate (not its returns) between ``start`` and ``end``, both exclusive."""
    return (
        ticks.filter((col("tick_time") > start) & (col("tick_time") < end))
        .groupBy("currency_pair")
        .agg(
            stddev_samp("rate").alias("volatility"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            avg("rate").alias("avg_rate"),
        )
        .withColumn("pct_range", (col("max_rate") - col("min_rate")) / col("avg_rate"))
    )


def build_ohlc_bars(ticks: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Build OHLC bars per pair and interval. All four values are aggregates, so high-volume pairs need no sort."""
    return ticks.groupBy(
        "currency_pair", floor_time("tick_time", interval).alias("bar_start")
    ).agg(
        min_by("rate", "tick_time").alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        max_by("rate", "tick_time").alias("close_rate"),
        count("*").alias("tick_count"),
    )


def filter_large_moves(price_bars: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Return bars whose relative open-to-close move exceeds ``threshold`` in either direction."""
    relative_move = F.abs(col("close_rate") - col("open_rate")) / col("open_rate")
    return price_bars.filter(relative_move > threshold).select(
        "currency_pair",
        "bar_start",
        "open_rate",
        "close_rate",
        F.round(100 * relative_move, 2).alias("pct_move"),
    )
