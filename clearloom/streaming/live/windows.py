"""Event-time aggregations with constant-size state per window, regardless of the number of events.

They run in update mode, so windows that are still open are emitted too. Each includes a monotonically
increasing count, which the output table uses to identify a window's latest revision.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, window

THROUGHPUT_WINDOW_SECONDS = 300
MAX_ERROR_RATIO = 0.005


def build_price_bars(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) rates per ``currency_pair`` and ``bar_start``."""
    sort_key = struct("tick_time", "record_id")
    return quotes.groupBy("currency_pair", "bar_start").agg(
        min_by("rate", sort_key).alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        max_by("rate", sort_key).alias("close_rate"),
        count("*").alias("quotes_seen"),
    )


def throughput(validated: DataFrame) -> DataFrame:
    """Compute message and error rates per topic, over sliding windows that start every minute."""
    record_count = col("record_count")
    error_count = col("error_count")
    return (
        validated.groupBy(
            "topic",
            window("published_at", f"{THROUGHPUT_WINDOW_SECONDS} seconds", "1 minute"),
        )
        .agg(count("*").alias("record_count"), count("reason").alias("error_count"))
        .select(
            "topic",
            col("window.start").alias("window_start"),
            record_count,
            error_count,
            (record_count / THROUGHPUT_WINDOW_SECONDS).alias("records_per_second"),
            (error_count / THROUGHPUT_WINDOW_SECONDS).alias("errors_per_second"),
            (error_count / record_count).alias("error_ratio"),
            (error_count / record_count > MAX_ERROR_RATIO).alias("alert"),
        )
    )
