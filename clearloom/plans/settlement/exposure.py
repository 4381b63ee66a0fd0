"""Unsettled credit exposure and discrepancies between the ledger and the clearing house."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from clearloom.functions.numbers import MONEY_TOTAL, coalesce_zero
from clearloom.operators.shapes import union_with_label
from clearloom.operators.versions import latest
from clearloom.sources.lake import current_transactions
from clearloom.sources.schemas import PUBLICATION_ORDER


def find_discrepancies(transactions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return mismatched transaction ids with the first applicable reason. Both inputs must have one row per id."""
    transaction = col("ours")
    settlement = col("theirs")
    timestamp_columns = ("booking_timestamp", "settlement_timestamp")
    booking_time_matches, settlement_time_matches = (
        transaction[name].eqNullSafe(settlement[name]) for name in timestamp_columns
    )
    reason = (
        when(transaction.isNull(), "UNKNOWN_TRANSACTION")
        .when(
            settlement.isNull(), when(transaction["status"] == "CLEARED", "UNCONFIRMED")
        )
        .when(transaction["status"] != settlement["status"], "STATUS_DIFFERS")
        .when(~(booking_time_matches & settlement_time_matches), "TIME_DIFFERS")
    )
    ledger_records = transactions.select(
        "transaction_id",
        struct("merchant_id", "amount", "status", *timestamp_columns).alias("ours"),
    )
    clearing_records = settlements.select(
        "transaction_id",
        struct("status", "clearing_status", *timestamp_columns).alias("theirs"),
    )
    return (
        ledger_records.join(clearing_records, "transaction_id", "full")
        .select(
            "transaction_id",
            reason.alias("discrepancy"),
            "ours.merchant_id",
            "ours.amount",
            transaction["status"].alias("transaction_status"),
            transaction["settlement_timestamp"].alias("recorded_settlement_at"),
            settlement["status"].alias("settlement_status"),
            "theirs.clearing_status",
            settlement["settlement_timestamp"].alias("confirmed_settlement_at"),
        )
        .filter(col("discrepancy").isNotNull())
    )


def compute_credit_exposure(
    merchant_updates: DataFrame, counterparties: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Compare each merchant's pending amount with its latest published credit limit, falling back to master data."""
    limit_columns = ("merchant_id", "merchant_name", "credit_limit")
    topic_limits = latest(merchant_updates, ["merchant_id"], PUBLICATION_ORDER).select(
        *limit_columns
    )
    master_limits = counterparties.select(
        "counterparty_id", "counterparty_name", "credit_limit"
    ).toDF(*limit_columns)
    limits = union_with_label(
        {
            "topic": topic_limits,
            "table": master_limits.join(topic_limits, "merchant_id", "left_anti"),
        },
        "limit_source",
    )
    pending_totals = (
        current_transactions(raw_transactions, col("status") == "PENDING")
        .groupBy("merchant_id")
        .agg(count("*").alias("pending_count"), F.sum("amount").alias("exposure"))
    )
    headroom = (col("credit_limit") - coalesce_zero("exposure")).cast(MONEY_TOTAL)
    return limits.join(pending_totals, "merchant_id", "left").select(
        *limit_columns,
        "limit_source",
        coalesce_zero("pending_count").alias("pending_count"),
        coalesce_zero("exposure").alias("exposure"),
        headroom.alias("headroom"),
        (headroom < 0).alias("over_limit"),
    )
