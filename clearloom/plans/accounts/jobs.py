"""Account reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clearloom.clock import DEFAULT_AS_OF
from clearloom.plans.accounts import balances, statements
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.versioned import publish


def high_balance_accounts(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the active accounts with the largest balances above 100,000."""
    return balances.get_top_balances(
        read_table(spark, data_dir, "account_updates"), limit=limit
    )


def account_velocity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each active account by its transaction count over the past seven days."""
    return balances.velocity(
        *read_tables(spark, data_dir, "account_updates", "raw_transactions"), as_of
    )


def restated_balances(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Restate each balance for the adjustments booked since the account was last updated."""
    return balances.restate_balances(
        *read_tables(spark, data_dir, "account_updates", "raw_transactions"), as_of
    )


def daily_balance_verification(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write closing balances to ``<target>/daily_balances`` and compare each change with the settled amount."""
    account_updates, raw_transactions = read_tables(
        spark, data_dir, "account_updates", "raw_transactions"
    )
    snapshots = publish(
        balances.build_daily_snapshots(account_updates), target, "daily_balances"
    )
    return balances.verify_snapshots(snapshots, raw_transactions)


def account_statements(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every account's weekly statement lines to ``<target>/statements``, partitioned by week."""
    tables = read_tables(
        spark, data_dir, "raw_transactions", "account_updates", "counterparties"
    )
    lines = statements.build_weekly_lines(*tables)
    return publish(
        lines.hint("rebalance", col("week_start")), target, "statements", ["week_start"]
    )
