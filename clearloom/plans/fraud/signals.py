"""Rule-based fraud signals per payment, hour, counterparty and customer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    when,
)

from clearloom.clock import HOUR
from clearloom.functions.numbers import mean_amount, rounded_percent
from clearloom.functions.times import floor_time, utc_day
from clearloom.plans.payments.parties import CUSTOMER_KEY, has_status, with_counterparty

HIGH_AMOUNT = 5000
DELAYED_AFTER = 2 * HOUR
MAX_PAYMENTS_PER_HOUR = 3


def is_risky() -> Column:
    return (col("amount") > HIGH_AMOUNT) | has_status("failed")


def get_high_risk_payments(
    payments: DataFrame,
    counterparties: DataFrame,
    delayed_as_of: datetime | None = None,
) -> DataFrame:
    """Return high-value or failed payments, plus those pending for over two hours at ``delayed_as_of``, if set."""
    is_high_risk = is_risky()
    if delayed_as_of:
        is_high_risk |= has_status("pending") & (
            col("transaction_date") < delayed_as_of - DELAYED_AFTER
        )
    category = (
        when(col("amount") > HIGH_AMOUNT, "HIGH_AMOUNT")
        .when(has_status("failed"), "FAILED_TXN")
        .otherwise("DELAYED")
    )
    high_risk_payments = payments.filter(is_high_risk).select(
        "transaction_id",
        "customer_email",
        "counterparty_id",
        "amount",
        "status",
        "transaction_date",
        category.alias("risk_category"),
    )
    return with_counterparty(high_risk_payments, counterparties)


def busy_hours(
    payments: DataFrame, more_than: int = MAX_PAYMENTS_PER_HOUR
) -> DataFrame:
    """Aggregate payments per customer and UTC hour, keeping groups whose count exceeds ``more_than``."""
    return (
        payments.groupBy(
            *CUSTOMER_KEY,
            floor_time("transaction_date", HOUR).alias("transaction_hour")
        )
        .agg(
            count("*").alias("transactions_per_hour"),
            F.sum("amount").alias("total_amount_per_hour"),
            F.max("amount").alias("max_amount"),
            count_distinct("counterparty_id").alias("unique_counterparties"),
        )
        .filter(col("transactions_per_hour") > more_than)
    )


def build_counterparty_profiles(
    payments: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Aggregate failures, volume and distinct customers per counterparty. Customers are counted by email only."""
    failed_count = count_if(has_status("failed"))
    totals = payments.groupBy("counterparty_id").agg(
        count("*").alias("total_transactions"),
        count_if(has_status("executed")).alias("successful_count"),
        failed_count.alias("failed_count"),
        rounded_percent(failed_count, count("*")).alias("failure_rate"),
        F.sum("amount").alias("total_volume"),
        mean_amount("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        count_distinct("customer_email").alias("unique_customers"),
    )
    return with_counterparty(totals, counterparties, "counterparty_type")


def build_customer_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate spending and failure metrics per customer, across all payment statuses."""
    failed_count = count_if(has_status("failed"))
    return payments.groupBy(*CUSTOMER_KEY).agg(
        count("*").alias("total_transactions"),
        count_distinct("counterparty_id").alias("unique_counterparties"),
        count_distinct(utc_day("transaction_date")).alias("active_days"),
        F.sum("amount").alias("total_spend"),
        mean_amount("amount").alias("avg_transaction"),
        stddev_samp("amount").alias("amount_volatility"),
        F.max("amount").alias("max_transaction"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        failed_count.alias("failed_transactions"),
        rounded_percent(failed_count, count("*")).alias("failure_rate"),
    )
