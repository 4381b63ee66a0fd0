"""Reports on account balances and booked transactions.

Transactions are pre-aggregated per account, so a hot account contributes only one row to the join.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit

from clearloom.clock import DAY
from clearloom.functions.numbers import MONEY_TOTAL, mean_amount, coalesce_zero
from clearloom.functions.risk import label_by_threshold
from clearloom.functions.times import utc_day
from clearloom.operators.joins import splittable_join
from clearloom.operators.timeline import with_window_columns
from clearloom.operators.versions import latest
from clearloom.sources.lake import (
    ACCOUNT_ORDER,
    Bookings,
    current_accounts,
    current_transactions,
)

# The weekly transaction count above which each velocity level applies.
VELOCITY_LEVELS = {"HIGH": 50, "MEDIUM": 20}


def get_top_balances(
    account_updates: DataFrame, balance_threshold: float = 100_000, limit: int = 1000
) -> DataFrame:
    return (
        current_accounts(account_updates)
        .filter((col("status") == "ACTIVE") & (col("balance") > balance_threshold))
        .select("account_id", "customer_id", "balance", "account_type")
        .orderBy(desc("balance"), "account_id")
        .limit(limit)
    )


def velocity(
    account_updates: DataFrame,
    raw_transactions: DataFrame,
    as_of: datetime,
    lookback: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute transaction velocity per active account. Accounts with no recent activity get count 0 and a null total."""
    activity = (
        Bookings.after(raw_transactions, as_of - lookback)
        .transactions()
        .groupBy("account_id")
        .agg(
            count("*").alias("transactions"),
            F.sum("amount").alias("total_spent_7d"),
            mean_amount("amount").alias("avg_transaction_amount"),
        )
    )
    active_accounts = current_accounts(account_updates).filter(
        col("status") == "ACTIVE"
    )
    return active_accounts.join(activity, "account_id", "left").select(
        "account_id",
        "customer_name",
        "balance",
        coalesce_zero("transactions").alias("transaction_count_7d"),
        "total_spent_7d",
        "avg_transaction_amount",
        label_by_threshold("transactions", VELOCITY_LEVELS, otherwise="LOW").alias(
            "velocity_score"
        ),
    )


def restate_balances(
    account_updates: DataFrame, raw_transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each account's balance before and after the signed adjustments booked since its last update."""
    accounts = current_accounts(account_updates).select(
        "account_id",
        col("last_updated").alias("snapshot_date"),
        col("balance").alias("balance_before"),
    )
    is_adjustment = (col("transaction_type") == "ADJUSTMENT") & (
        col("booking_timestamp") <= as_of
    )
    adjustments = current_transactions(raw_transactions, is_adjustment)
    adjustment_totals = (
        splittable_join(adjustments, accounts, ["account_id"])
        .filter(col("booking_timestamp") > col("snapshot_date"))
        .groupBy("account_id")
        .agg(
            count("*").alias("adjustment_count"),
            F.sum("amount").alias("adjustment_total"),
        )
    )
    return (
        accounts.join(adjustment_totals, "account_id", "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("adjustment_count", "adjustment_total")
            }
        )
        .withColumn(
            "balance_after",
            (col("balance_before") + col("adjustment_total")).cast(MONEY_TOTAL),
        )
    )


def build_daily_snapshots(account_updates: DataFrame) -> DataFrame:
    """Return each account's latest state for every UTC day on which it was updated."""
    dated_updates = account_updates.withColumn("snapshot_day", utc_day("last_updated"))
    return latest(dated_updates, ["account_id", "snapshot_day"], ACCOUNT_ORDER).select(
        "account_id",
        "snapshot_day",
        "last_updated",
        col("balance").alias("closing_balance"),
        "available_balance",
    )


def verify_snapshots(snapshots: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Return the balance change and settlement totals between consecutive snapshots, for reconciliation.

    Snapshots and settlements are unioned into one timeline per account. The amount settled between two
    snapshots is the difference of their running totals, which avoids a range join. The final window
    processes at most one row per account and calendar day.
    """

    def build_timeline(transactions: DataFrame) -> DataFrame:
        settlements = transactions.filter(col("status") == "CLEARED").select(
            "account_id",
            col("settlement_timestamp").alias("time"),
            lit(False).alias("is_snapshot"),
            "amount",
        )
        snapshot_events = snapshots.select(
            "account_id",
            col("last_updated").alias("time"),
            lit(True).alias("is_snapshot"),
            "snapshot_day",
            "closing_balance",
        )
        return settlements.dropna().unionByName(
            snapshot_events, allowMissingColumns=True
        )

    running_totals = with_window_columns(
        build_timeline(current_transactions(raw_transactions)),
        ["account_id"],
        ["time", "is_snapshot"],
        running={
            "count_so_far": (~col("is_snapshot")).cast("int"),
            "amount_so_far": coalesce_zero("amount"),
        },
        like=build_timeline(raw_transactions),
    )
    window = Window.partitionBy("account_id").orderBy("snapshot_day")
    balance_change, settled_count, settled_amount = (
        col(name) - lag(name).over(window)
        for name in ("closing_balance", "count_so_far", "amount_so_far")
    )
    return running_totals.filter("is_snapshot").select(
        "account_id",
        "snapshot_day",
        "closing_balance",
        balance_change.cast(MONEY_TOTAL).alias("balance_change"),
        settled_count.alias("settled_count"),
        settled_amount.cast(MONEY_TOTAL).alias("settled_amount"),
    )
