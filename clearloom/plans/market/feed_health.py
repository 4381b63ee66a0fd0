"""Completeness and accuracy checks for the FX rate feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clearloom.clock import DAY, MINUTE
from clearloom.functions.numbers import percent
from clearloom.functions.times import (
    floor_time,
    shift_time,
    utc_day,
    elapsed_whole_units,
)
from clearloom.operators.timeline import with_window_columns
from clearloom.sources.lake import get_valid_ticks

BENCHMARK_SOURCE = "benchmark"


def find_feed_gaps(fx_rates: DataFrame) -> DataFrame:
    """Find runs of minutes without a quote, with the completeness of the day on which each gap starts.

    Before sorting, quotes are aggregated to one row per pair and day, holding at most 1440 quoted minutes.
    The cost after the scan therefore depends on the number of days rather than on a pair's tick volume.
    """
    pair_window = Window.partitionBy("currency_pair").orderBy("day")
    daily_coverage = (
        fx_rates.groupBy("currency_pair", utc_day("tick_time").alias("day"))
        .agg(sort_array(collect_set(floor_time("tick_time", MINUTE))).alias("minutes"))
        .withColumn("filled", size("minutes"))
        .withColumn(
            "next",
            lead(struct("day", "filled", get("minutes", 0).alias("minute"))).over(
                pair_window
            ),
        )
    )
    candidate_gaps = transform(
        "minutes",
        lambda minute, index: struct(
            shift_time(minute, MINUTE).alias("gap_start"),
            coalesce(get("minutes", index + 1), "next.minute").alias("gap_end"),
        ),
    )
    # A gap after the last minute of a day starts on the next day, which may have no quotes at all.
    gap_day = utc_day("gap_start")
    quoted_minutes = (
        when(gap_day == col("day"), col("filled"))
        .when(gap_day == col("next.day"), col("next.filled"))
        .otherwise(0)
    )
    return (
        daily_coverage.select(
            "currency_pair", "day", "filled", "next", inline(candidate_gaps)
        )
        .filter(col("gap_end") > col("gap_start"))
        .select(
            "currency_pair",
            "gap_start",
            "gap_end",
            elapsed_whole_units("gap_start", "gap_end", MINUTE).alias(
                "missing_minutes"
            ),
            percent(quoted_minutes, lit(DAY // MINUTE)).alias("day_completeness_pct"),
        )
    )


def find_benchmark_deviations(
    fx_rates: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return ticks whose relative deviation from the pair's latest preceding benchmark is at least ``tolerance``."""
    is_benchmark = col("rate_source").eqNullSafe(BENCHMARK_SOURCE)
    ticks_with_benchmark = with_window_columns(
        get_valid_ticks(fx_rates).select(
            "currency_pair", "tick_time", "rate_source", "rate"
        ),
        ["currency_pair"],
        ["tick_time"],
        previous={
            "benchmark_time": when(is_benchmark, col("tick_time")),
            "benchmark_rate": when(is_benchmark, col("rate")),
        },
        like=fx_rates,
    )
    deviation = F.abs(col("rate") - col("benchmark_rate")) / col("benchmark_rate")
    return ticks_with_benchmark.filter(
        ~is_benchmark & (deviation >= tolerance)
    ).withColumn("deviation", deviation)
