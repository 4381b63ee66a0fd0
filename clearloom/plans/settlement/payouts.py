"""Net payouts and settlement outcomes for transactions in the lake."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from clearloom.clock import start_of_day
from clearloom.functions.numbers import MONEY_TOTAL
from clearloom.functions.risk import fraud_decision
from clearloom.functions.times import utc_day
from clearloom.sources.lake import Bookings, current_scores, current_transactions

_SETTLEMENT_TERM_COLUMNS = (
    "counterparty_id",
    "counterparty_name",
    "settlement_period",
    "fee_percentage",
)
# Cap extreme settlement periods so the start date stays within the datetime range.
_MAX_SETTLEMENT_PERIOD_DAYS = 700_000


def compute_net_payouts(
    counterparties: DataFrame, raw_transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute gross, fee and net amounts for cleared transactions in each counterparty's settlement period.

    Transactions are pre-aggregated by merchant and day before joining the settlement terms, to avoid skew
    from high-volume merchants. Fees and net amounts are each rounded once, from exact values.
    """
    age_in_days = datediff(utc_day(as_of), utc_day("booking_timestamp"))
    max_period_days = counterparties.agg(F.max("settlement_period")).first()[0] or 0
    period_start = start_of_day(
        as_of, min(max(max_period_days, 0), _MAX_SETTLEMENT_PERIOD_DAYS) - 1
    )
    daily_totals = (
        Bookings(raw_transactions, period_start, where=col("status") == "CLEARED")
        .transactions()
        .groupBy(
            col("merchant_id").alias("counterparty_id"),
            age_in_days.alias("age_in_days"),
        )
        .agg(count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    fees = col("gross_amount") * col("fee_percentage") * Decimal("0.01")
    return (
        daily_totals.join(
            counterparties.select(*_SETTLEMENT_TERM_COLUMNS), "counterparty_id"
        )
        .filter(col("age_in_days") < col("settlement_period"))
        .groupBy(*_SETTLEMENT_TERM_COLUMNS)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("gross_amount"),
        )
        .withColumn("fees", F.round(fees, 2).cast(MONEY_TOTAL))
        .withColumn(
            "net_settlement", F.round(col("gross_amount") - fees, 2).cast(MONEY_TOTAL)
        )
    )


def aggregate_outcomes_by_decision(
    raw_transactions: DataFrame, fraud_scores: DataFrame
) -> DataFrame:
    """Aggregate daily transaction counts and amounts by fraud decision and settlement status."""
    decision = coalesce(fraud_decision("risk_level"), lit("UNSCORED"))
    return (
        current_transactions(raw_transactions)
        .join(
            current_scores(fraud_scores).select("transaction_id", "risk_level"),
            "transaction_id",
            "left",
        )
        .groupBy(
            utc_day("booking_timestamp").alias("booking_day"),
            decision.alias("decision"),
            "status",
        )
        .agg(
            count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
        )
    )
