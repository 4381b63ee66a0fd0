"""Time constants and reporting period helpers.

Reports take an ``as_of`` timestamp instead of reading the system clock, so reruns are deterministic.
The CLI defaults it to the current time; library calls default to ``DEFAULT_AS_OF``.
"""

from datetime import UTC, datetime, timedelta

DEFAULT_AS_OF = datetime(2026, 5, 30, 12, tzinfo=UTC)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def start_of_day(timestamp: datetime, days_earlier: int = 0) -> datetime:
    """Truncate ``timestamp`` to midnight UTC and subtract ``days_earlier`` days."""
    return (
        timestamp.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
        - days_earlier * DAY
    )


def previous_month_range(timestamp: datetime) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the last full UTC month before ``timestamp``."""
    end = start_of_day(timestamp).replace(day=1)
    return (end - DAY).replace(day=1), end
