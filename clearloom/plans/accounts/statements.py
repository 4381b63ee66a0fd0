"""Weekly account statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct, trunc, when

from clearloom.functions.numbers import MONEY_TOTAL
from clearloom.functions.times import utc_day
from clearloom.operators.joins import splittable_join
from clearloom.operators.timeline import with_window_columns
from clearloom.operators.versions import latest
from clearloom.sources.lake import ACCOUNT_ORDER, current_transactions

_STATEMENT_KEYS = ["account_id", "week_start"]


def build_weekly_lines(
    raw_transactions: DataFrame, account_updates: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Build a numbered line per current transaction of a known account, with the week's running total and balances."""
    versions = raw_transactions.withColumn(
        "week_start", trunc(utc_day("booking_timestamp"), "week")
    )
    cleared_amount = when(col("status") == "CLEARED", col("amount")).otherwise(0)
    lines = with_window_columns(
        current_transactions(versions).filter(col("account_id").isNotNull()),
        _STATEMENT_KEYS,
        ["booking_timestamp", "transaction_id"],
        running={"line_no": lit(1), "cleared_total": cleared_amount},
        like=versions,
    )
    lines_with_headers = splittable_join(
        lines,
        _build_headers(versions.select(*_STATEMENT_KEYS).distinct(), account_updates),
        _STATEMENT_KEYS,
    )
    payees = counterparties.select(
        col("counterparty_id").alias("merchant_id"), "counterparty_name"
    )
    return splittable_join(lines_with_headers, payees, ["merchant_id"], "left").select(
        *_STATEMENT_KEYS,
        "line_no",
        "customer_id",
        "customer_name",
        "transaction_id",
        "booking_timestamp",
        "counterparty_name",
        "transaction_type",
        "status",
        "amount",
        col("cleared_total").cast(MONEY_TOTAL),
        "opening_balance",
        "closing_balance",
    )


def _build_headers(statement_weeks: DataFrame, account_updates: DataFrame) -> DataFrame:
    """Return the account holder and the opening and closing balances per account and week.

    The windows process only one row per account and calendar week.
    """
    updates = account_updates.withColumn(
        "week_start", trunc(utc_day("last_updated"), "week")
    )
    state = struct("customer_id", "customer_name", "balance").alias("state")
    weekly_states = (
        latest(updates, _STATEMENT_KEYS, ACCOUNT_ORDER)
        .select(*_STATEMENT_KEYS, state)
        .join(statement_weeks, _STATEMENT_KEYS, "full")
    )
    window = Window.partitionBy("account_id").orderBy("week_start")
    opening_state, closing_state, latest_state = (
        last("state", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (-1, Window.currentRow, Window.unboundedFollowing)
    )
    return weekly_states.select(
        *_STATEMENT_KEYS,
        latest_state["customer_id"].alias("customer_id"),
        latest_state["customer_name"].alias("customer_name"),
        opening_state["balance"].alias("opening_balance"),
        closing_state["balance"].alias("closing_balance"),
    ).filter(col("customer_id").isNotNull())
