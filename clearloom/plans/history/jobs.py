"""Jobs over the transaction table's history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF, HOUR
from clearloom.plans.history import states
from clearloom.sources.tables import read_table
from clearloom.sources.versioned import publish


def restore_transactions(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = DEFAULT_AS_OF - 2 * HOUR,
    target: str | None = None,
) -> DataFrame:
    """Write the transaction snapshot as of ``moment`` to ``<target>/restored_transactions``."""
    snapshot = states.get_snapshot_at(
        read_table(spark, data_dir, "raw_transactions"), moment
    )
    return publish(snapshot, target, "restored_transactions")


def transaction_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2026, 4, 25, 10, tzinfo=UTC),
) -> DataFrame:
    """Report the transactions inserted, deleted or updated after ``since``, for auditing."""
    return states.get_changes_since(
        read_table(spark, data_dir, "raw_transactions"), since
    )


def batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transaction table commit with its size, record range, checksum and time since the previous commit."""
    return states.commits(read_table(spark, data_dir, "raw_transactions"))
