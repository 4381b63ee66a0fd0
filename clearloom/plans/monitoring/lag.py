"""Consumer lag: the delay between publishing and reading a message."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from clearloom.clock import MINUTE
from clearloom.functions.risk import label_by_threshold
from clearloom.functions.times import elapsed, floor_time
from clearloom.operators.episodes import find_sustained_breaches

# Lag thresholds in seconds, by severity. Market thresholds are lower because market data goes stale sooner.
LAG_THRESHOLDS = {"critical": 60, "warning": 30}
MARKET_LAG_THRESHOLDS = {"critical": 30, "warning": 10}


def lag_seconds() -> Column:
    return elapsed("published_at", "read_at")


def lag_threshold(state: str) -> Column:
    return when(
        col("topic").startswith("market-"), MARKET_LAG_THRESHOLDS[state]
    ).otherwise(LAG_THRESHOLDS[state])


def aggregate_lag_by_window(
    messages: DataFrame, window_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    return (
        messages.groupBy(
            "topic", floor_time("published_at", window_duration).alias("window_start")
        )
        .agg(
            count("*").alias("message_count"),
            avg(lag_seconds()).alias("avg_lag_seconds"),
            F.max(lag_seconds()).alias("max_lag_seconds"),
        )
        .withColumn(
            "state",
            label_by_threshold(
                "max_lag_seconds",
                {state: lag_threshold(state) for state in LAG_THRESHOLDS},
                "ok",
            ),
        )
    )


def find_sustained_lag_episodes(
    messages: DataFrame, min_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find runs of consecutive minutes with critical lag that last at least ``min_duration``."""
    samples = messages.groupBy(
        "topic", floor_time("published_at", MINUTE).alias("minute")
    ).agg(F.max(lag_seconds()).alias("lag"))
    episodes = find_sustained_breaches(
        samples,
        ["topic"],
        "minute",
        "lag",
        col("lag") > lag_threshold("critical"),
        min_duration,
    )
    return episodes.toDF(
        "topic", "first_minute", "last_minute", "sample_count", "peak_lag_seconds"
    )
