"""Current-state views of the append-only lake tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, timestamp_micros, unix_micros

from clearloom.operators.joins import within_broadcast_size
from clearloom.operators.versions import earliest, latest
from clearloom.sources.schemas import PUBLICATION_ORDER
from clearloom.sources.warehouse import BY_BOOKING_DAY

_COMMIT_ORDER = ("ingest_timestamp", "record_id")
SCORE_ORDER = ("evaluated_at", "record_id")
ACCOUNT_ORDER = ("last_updated", "record_id")


def is_test_traffic() -> Column:
    return col("transaction_id").startswith("test_")


def filter_committed_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows of a lake table that were ingested at or before ``as_of``."""
    return df.filter(col("ingest_timestamp") <= as_of)


def get_transaction_order(raw_transactions: DataFrame) -> tuple[str, ...]:
    """Return the version sort keys, preferring publish time since offsets are not comparable across partitions."""
    return (
        PUBLICATION_ORDER
        if set(PUBLICATION_ORDER) <= set(raw_transactions.columns)
        else _COMMIT_ORDER
    )


def current_transactions(
    raw_transactions: DataFrame, where: Column | None = None
) -> DataFrame:
    """Return the latest version of each transaction, unless that version is a tombstone."""
    return _drop_deleted(_get_latest_versions(raw_transactions, where))


def _get_latest_versions(
    raw_transactions: DataFrame, where: Column | None = None
) -> DataFrame:
    return latest(
        raw_transactions,
        ["transaction_id"],
        get_transaction_order(raw_transactions),
        where,
    )


def _drop_deleted(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.filter(~col("is_deleted")).drop(
        *PUBLICATION_ORDER, *BY_BOOKING_DAY.partitions
    )


class Bookings:
    """Transactions whose latest version is booked in ``[start, end)`` and matches ``where``.

    Candidates are read only from the date partitions in that range. Corrections and scores can be in any partition,
    so they are semi-joined to the candidate IDs before the shuffle if the IDs are small enough to broadcast.
    Versions older than every candidate can neither match nor supersede a match, so the scan filters them out.
    """

    def __init__(
        self,
        raw_transactions: DataFrame,
        start: datetime,
        end: datetime | None = None,
        where: Column | None = None,
    ) -> None:
        self._wanted = BY_BOOKING_DAY.covers(raw_transactions, start, end) & (
            lit(True) if where is None else where
        )
        candidates = raw_transactions.filter(self._wanted)
        version_ts = col(get_transaction_order(raw_transactions)[0])
        can_broadcast, min_micros = candidates.agg(
            within_broadcast_size(["transaction_id"]), F.min(unix_micros(version_ts))
        ).first()
        self._ids = (
            broadcast(candidates.select("transaction_id")) if can_broadcast else None
        )
        self._versions = raw_transactions.filter(
            version_ts >= timestamp_micros(lit(min_micros).cast("long"))
        )

    @classmethod
    def after(
        cls, raw_transactions: DataFrame, cutoff: datetime, where: Column | None = None
    ) -> "Bookings":
        return cls(raw_transactions, cutoff + cutoff.resolution, where=where)

    def transactions(self) -> DataFrame:
        return _drop_deleted(
            _get_latest_versions(self._thinned(self._versions)).filter(self._wanted)
        )

    def scored(self, fraud_scores: DataFrame, how: str = "inner") -> DataFrame:
        """Join the transactions to their latest fraud scores."""
        return self.transactions().join(
            current_scores(self._thinned(fraud_scores)), "transaction_id", how
        )

    def _thinned(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self._ids is None
            else df.join(self._ids, "transaction_id", "left_semi")
        )


def current_scores(fraud_scores: DataFrame) -> DataFrame:
    """Return the latest score per transaction. It is safe to apply a lower bound on ``evaluated_at`` first."""
    return latest(fraud_scores, ["transaction_id"], SCORE_ORDER)


def current_accounts(account_updates: DataFrame) -> DataFrame:
    """Return the latest state of each account, regardless of ingestion order."""
    return latest(account_updates, ["account_id"], ACCOUNT_ORDER)


def get_valid_ticks(fx_rates: DataFrame) -> DataFrame:
    """Filter to positive rates and deduplicate by currency pair and tick time, keeping the first record stored."""
    return earliest(
        fx_rates.filter(col("rate") > 0), ["tick_time", "currency_pair"], ["record_id"]
    )
