"""Customer and counterparty helpers for the payment reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Reports identify a customer by an exact match on this composite key, whereas the graph merges spelling variants.
CUSTOMER_KEY = ("customer_email", "customer_kyc_id")

SETTLEMENT_STATUSES = ("executed", "pending", "failed")


def has_status(status: str) -> Column:
    return col("status") == status


def filter_by_customer(
    payments: DataFrame, email: str | None, kyc_id: str | None
) -> DataFrame:
    """Filter payments to one customer, or return all payments if neither key is given."""
    if email is None and kyc_id is None:
        return payments
    if email is None or kyc_id is None:
        raise ValueError("a customer is identified by an email and a KYC id together")
    return payments.filter(
        (col("customer_email") == email) & (col("customer_kyc_id") == kyc_id)
    )


def with_counterparty(
    df: DataFrame, counterparties: DataFrame, *attributes: str
) -> DataFrame:
    """Add the counterparty name and ``attributes`` after ``counterparty_id``, with nulls for unmatched rows.

    There is no broadcast hint because the counterparties table grows over time. Spark broadcasts it while
    it is small, and otherwise uses a shuffle join and splits partitions skewed by a high-volume payee.
    """
    lookup_columns = ("counterparty_name", *attributes)
    insert_index = df.columns.index("counterparty_id") + 1
    joined = df.join(
        counterparties.select("counterparty_id", *lookup_columns),
        "counterparty_id",
        "left",
    )
    return joined.select(
        *df.columns[:insert_index], *lookup_columns, *df.columns[insert_index:]
    )
