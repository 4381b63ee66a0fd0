"""Daily settlement reconciliation reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from clearloom.clock import HOUR
from clearloom.functions.numbers import mean_amount, rounded_quotient, sum_where
from clearloom.functions.times import (
    elapsed,
    to_micros,
    micros_between,
    utc_day,
    elapsed_whole_units,
)
from clearloom.plans.payments.parties import (
    CUSTOMER_KEY,
    SETTLEMENT_STATUSES,
    has_status,
    with_counterparty,
)


def get_unsettled_payments(
    payments: DataFrame, counterparties: DataFrame, as_of: datetime, limit: int = 100
) -> DataFrame:
    """Return the oldest unexecuted payments, including failed and cancelled ones."""
    sort_keys = ("transaction_date", "transaction_id")
    oldest_unsettled = (
        payments.filter(~has_status("executed")).orderBy(*sort_keys).limit(limit)
    )
    with_age = oldest_unsettled.select(
        "transaction_id",
        "customer_email",
        "counterparty_id",
        "amount",
        col("status").alias("transaction_status"),
        "transaction_date",
        elapsed("transaction_date", as_of).alias("seconds_since_transaction"),
        elapsed_whole_units("transaction_date", as_of).alias("days_pending"),
        col("created_at").alias("loaded_at"),
    )
    return with_counterparty(with_age, counterparties).orderBy(*sort_keys).limit(limit)


def aggregate_by_counterparty(
    payments: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Aggregate payments by counterparty and status, then join the counterparty names."""
    totals = payments.groupBy("counterparty_id", "status").agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        mean_amount("amount").alias("avg_amount"),
        F.min("transaction_date").alias("oldest_transaction"),
        F.max("transaction_date").alias("newest_transaction"),
    )
    return with_counterparty(totals, counterparties)


def find_overdue_payments(
    payments: DataFrame,
    counterparties: DataFrame,
    as_of: datetime,
    sla_threshold: timedelta = HOUR,
) -> DataFrame:
    """Return all payments that have been pending for strictly longer than ``sla_threshold``."""
    hours_pending = rounded_quotient(
        micros_between("transaction_date", as_of), to_micros(HOUR)
    )
    overdue = payments.filter(
        has_status("pending") & (col("transaction_date") < as_of - sla_threshold)
    ).select(
        "transaction_id",
        "customer_email",
        "counterparty_id",
        "amount",
        elapsed("transaction_date", as_of).alias("seconds_pending"),
        hours_pending.cast("decimal(12,2)").alias("hours_pending"),
    )
    return with_counterparty(overdue, counterparties)


def get_recent_failures(
    payments: DataFrame, counterparties: DataFrame, as_of: datetime, limit: int = 50
) -> DataFrame:
    """Return the most recent failed payments with their age in whole 24-hour days."""
    sort_keys = (desc("transaction_date"), "transaction_id")
    recent_failures = (
        payments.filter(has_status("failed")).orderBy(*sort_keys).limit(limit)
    )
    with_age = recent_failures.select(
        "transaction_id",
        *CUSTOMER_KEY,
        "counterparty_id",
        "amount",
        "transaction_date",
        "created_at",
        elapsed_whole_units("transaction_date", as_of).alias("days_since_failure"),
    )
    return with_counterparty(with_age, counterparties).orderBy(*sort_keys).limit(limit)


def compute_daily_totals(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total amount for each settlement status per UTC day."""
    return payments.groupBy(utc_day("transaction_date").alias("settlement_date")).agg(
        count("*").alias("total_transactions"),
        *(count_if(has_status(status)).alias(status) for status in SETTLEMENT_STATUSES),
        *(
            sum_where("amount", has_status(status)).alias(f"{status}_amount")
            for status in SETTLEMENT_STATUSES
        ),
    )


def build_all_reports(
    payments: DataFrame, counterparties: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    return {
        "daily_reconciliation": compute_daily_totals(payments),
        "unsettled_payments": get_unsettled_payments(payments, counterparties, as_of),
        "settlement_by_counterparty": aggregate_by_counterparty(
            payments, counterparties
        ),
        "pending_sla_breaches": find_overdue_payments(payments, counterparties, as_of),
        "recent_failed_payments": get_recent_failures(payments, counterparties, as_of),
    }
