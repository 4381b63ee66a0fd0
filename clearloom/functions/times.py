"""Timestamp arithmetic in UTC.

Spark's ``to_date``, ``date_trunc`` and ``timestamp_diff`` depend on the session time zone. These functions use
epoch microseconds instead, so settlement dates are the same in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from clearloom.clock import DAY, SECOND
from clearloom.functions import ColumnOrName, as_column

Instant = ColumnOrName | datetime


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Instant, end: Instant) -> Column:
    return unix_micros(as_column(end)) - unix_micros(as_column(start))


def elapsed(start: Instant, end: Instant, unit: timedelta = SECOND) -> Column:
    """Return ``end - start`` as a signed, fractional number of units."""
    return micros_between(start, end) / to_micros(unit)


def elapsed_whole_units(start: Instant, end: Instant, unit: timedelta = DAY) -> Column:
    """Return ``end - start`` in whole units, truncated toward zero: 2 days 23 hours becomes 2 days."""
    return call_function("div", micros_between(start, end), lit(to_micros(unit)))


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def floor_time(time: ColumnOrName, interval: timedelta) -> Column:
    """Round ``time`` down to the start of its UTC-aligned ``interval``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def to_utc_ntz(time: Instant) -> Column:
    """Convert ``time`` to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(as_column(time)), epoch)


def utc_day(time: Instant) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(as_column(time)) / DAY.total_seconds()).cast("int")
    )


def format_iso(time: Instant) -> Column:
    """Format ``time`` as ISO 8601 in UTC, e.g. ``2026-05-30T12:00:00``, with six fractional digits if nonzero."""
    text = replace(to_utc_ntz(time).cast("string"), lit(" "), lit("T"))
    has_fraction = pmod(unix_micros(as_column(time)), lit(to_micros(SECOND))) != 0
    return when(
        has_fraction, rpad(text, len("yyyy-mm-ddThh:mm:ss.ffffff"), "0")
    ).otherwise(text)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a timestamp produced by ``format_iso``. Return null for invalid input."""
    return concat(text, lit("Z")).try_cast("timestamp")
