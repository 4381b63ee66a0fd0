"""Settlement reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF, HOUR
from clearloom.parallel import run_in_parallel
from clearloom.plans.settlement import exposure, payouts, reconciliation
from clearloom.sources.tables import read_tables
from clearloom.sources.versioned import publish
from clearloom.sources.workspace import new_work_path
from clearloom.streaming import landed


def unsettled_payments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 100,
) -> DataFrame:
    """Return the oldest payments that have not been executed, with their age."""
    return reconciliation.get_unsettled_payments(
        *read_tables(spark, data_dir, "payments", "counterparties"), as_of, limit
    )


def settlement_by_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, total, mean and date range per counterparty and status."""
    return reconciliation.aggregate_by_counterparty(
        *read_tables(spark, data_dir, "payments", "counterparties")
    )


def pending_sla_breaches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    deadline: timedelta = HOUR,
) -> DataFrame:
    """Find all payments still pending after the settlement deadline."""
    payments, counterparties = read_tables(
        spark, data_dir, "payments", "counterparties"
    )
    return reconciliation.find_overdue_payments(
        payments, counterparties, as_of, deadline
    )


def recent_failed_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, limit: int = 50
) -> DataFrame:
    """Return the most recent failed payments for investigation."""
    return reconciliation.get_recent_failures(
        *read_tables(spark, data_dir, "payments", "counterparties"), as_of, limit
    )


def daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Return daily counts and amounts of executed, pending and failed payments.

    Runs the full daily reconciliation, writing the totals and the unsettled, per-counterparty, pending
    and failed reports as separate tables under ``target``.
    """
    payments, counterparties = read_tables(
        spark, data_dir, "payments", "counterparties"
    )
    target = target or new_work_path(spark, "daily_reconciliation")
    reports = reconciliation.build_all_reports(payments, counterparties, as_of)
    return run_in_parallel(
        spark, reports, lambda name: publish(reports[name], target, name)
    )["daily_reconciliation"]


def net_settlement(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each counterparty's gross amount, fees and net payout for its settlement period."""
    return payouts.compute_net_payouts(
        *read_tables(spark, data_dir, "counterparties", "raw_transactions"), as_of
    )


def fraud_settlement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily amounts by fraud decision and settlement status to reveal blocked transactions that cleared."""
    return payouts.aggregate_outcomes_by_decision(
        *read_tables(spark, data_dir, "raw_transactions", "fraud_scores")
    )


def settlement_discrepancies(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Find discrepancies between the current transactions table and the clearing house records.

    Reads the merge and ingest job outputs from ``lake``, or runs those jobs first if it is not given.
    Writes to ``<target>/settlement_discrepancies``.
    """
    tables = landed.read_landed(
        spark, data_dir, lake, landed.CURRENT_TRANSACTIONS, landed.SETTLEMENT_STATUS
    )
    return publish(
        exposure.find_discrepancies(*tables), target, "settlement_discrepancies"
    )


def merchant_credit_exposure(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Compare each merchant's unsettled amount with its latest credit limit.

    Reads merchant updates from the ingest job's ``lake``, or ingests them from ``data_dir`` first if it is not given.
    """
    (updates,) = landed.read_landed(spark, data_dir, lake, landed.MERCHANTS)
    return exposure.compute_credit_exposure(
        updates, *read_tables(spark, data_dir, "counterparties", "raw_transactions")
    )
