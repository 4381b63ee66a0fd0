"""Helpers for handling late and duplicate events.

Filtering on each row's own arrival time is deterministic across replays. A watermark is not, since it
depends on previously seen events, but only a watermark lets Spark evict state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from clearloom.functions.times import Instant, to_micros, micros_between


def drop_stale(
    df: DataFrame, event_time: str, arrival_time: Instant, stale_after: timedelta
) -> DataFrame:
    """Drop rows that were at least ``stale_after`` old on arrival. A null arrival time counts as on time."""
    delay = micros_between(event_time, arrival_time)
    return df.filter(delay.isNull() | (delay < to_micros(stale_after)))


def with_watermark(
    stream: DataFrame, event_time: str, allowed_lateness: timedelta
) -> DataFrame:
    """Add a watermark ``allowed_lateness`` behind the latest event, so stateful operators can evict older state."""
    return stream.withWatermark(
        event_time, f"{to_micros(allowed_lateness)} microseconds"
    )
