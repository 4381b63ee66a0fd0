"""Customer payment reports. Each covers all customers unless filtered by ``email`` and ``kyc_id``."""

from pyspark.sql import DataFrame, SparkSession

from clearloom.plans.payments import reports
from clearloom.plans.payments.parties import filter_by_customer
from clearloom.sources.tables import read_table, read_tables


def customer_payment_history(
    spark: SparkSession,
    data_dir: str,
    email: str | None = None,
    kyc_id: str | None = None,
    newest: int = 100,
) -> DataFrame:
    """Return each customer's latest payments with the counterparty name and type."""
    payments, counterparties = read_tables(
        spark, data_dir, "payments", "counterparties"
    )
    return reports.get_payment_history(
        filter_by_customer(payments, email, kyc_id), counterparties, newest
    )


def customer_payment_summary(
    spark: SparkSession,
    data_dir: str,
    email: str | None = None,
    kyc_id: str | None = None,
) -> DataFrame:
    """Return each customer's payment total, counts by status, and first and last payment dates."""
    return reports.summarize_by_customer(
        filter_by_customer(read_table(spark, data_dir, "payments"), email, kyc_id)
    )


def customer_daily_payments(
    spark: SparkSession,
    data_dir: str,
    email: str | None = None,
    kyc_id: str | None = None,
) -> DataFrame:
    """Return the payment count, total amount and distinct counterparty count per customer and day."""
    return reports.summarize_by_customer_day(
        filter_by_customer(read_table(spark, data_dir, "payments"), email, kyc_id)
    )
