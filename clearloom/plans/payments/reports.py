"""Per-customer views of the payments table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from clearloom.functions.times import utc_day
from clearloom.operators.versions import top_per_key
from clearloom.plans.payments.parties import (
    CUSTOMER_KEY,
    SETTLEMENT_STATUSES,
    has_status,
    with_counterparty,
)


def get_payment_history(
    payments: DataFrame, counterparties: DataFrame, max_per_customer: int = 100
) -> DataFrame:
    """Return each customer's latest payments. The limit is applied before the counterparty join."""
    latest_payments = top_per_key(
        payments,
        CUSTOMER_KEY,
        [desc("transaction_date"), "transaction_id"],
        max_per_customer,
    ).select(
        "transaction_id",
        *CUSTOMER_KEY,
        "counterparty_id",
        "amount",
        "status",
        "transaction_date",
        col("created_at").alias("loaded_at"),
    )
    return with_counterparty(latest_payments, counterparties, "counterparty_type")


def summarize_by_customer(payments: DataFrame) -> DataFrame:
    """Aggregate payments per customer. Cancelled and unknown statuses are included in totals but not in status counts."""
    return payments.groupBy(*CUSTOMER_KEY).agg(
        count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        *(
            count_if(has_status(status)).alias(f"{status}_count")
            for status in SETTLEMENT_STATUSES
        ),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def summarize_by_customer_day(payments: DataFrame) -> DataFrame:
    """Aggregate payments per customer and UTC day. Days without payments are omitted."""
    return payments.groupBy(
        *CUSTOMER_KEY, utc_day("transaction_date").alias("transaction_day")
    ).agg(
        count("*").alias("daily_count"),
        F.sum("amount").alias("daily_total"),
        count_distinct("counterparty_id").alias("unique_counterparties"),
    )
