"""Data quality jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF, HOUR
from clearloom.operators.rules import evaluate_rules
from clearloom.operators.shapes import union_with_label
from clearloom.parallel import run_in_parallel
from clearloom.plans.quality import rulebook, transactions
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.topics import TRANSACTIONS, parse_valid_messages
from clearloom.sources.versioned import publish
from clearloom.sources.workspace import new_work_path


def transaction_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction rule's pass rate and classify it as ok, warning or critical."""
    return transactions.run_quality_checks(
        read_table(spark, data_dir, "raw_transactions")
    )


def master_data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts per rule for account updates and counterparties."""
    account_updates, counterparties = read_tables(
        spark, data_dir, "account_updates", "counterparties"
    )
    results = {
        "account_updates": evaluate_rules(
            account_updates, rulebook.account_rules(), once_per="record_id"
        ),
        "counterparties": evaluate_rules(counterparties, rulebook.counterparty_rules()),
    }
    return union_with_label(results, "table_name")


def market_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts per provider and rule for FX quotes."""
    quotes = read_table(spark, data_dir, "fx_rates").fillna({"rate_source": "unknown"})
    return evaluate_rules(
        quotes, rulebook.fx_rate_rules(), by=["rate_source"], once_per="record_id"
    )


def risk_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts per rule for fraud scores and risk profiles."""
    fraud_scores, risk_profiles = read_tables(
        spark, data_dir, "fraud_scores", "risk_profiles"
    )
    results = {
        "fraud_scores": evaluate_rules(
            fraud_scores, rulebook.fraud_score_rules(), once_per="record_id"
        ),
        "risk_profiles": evaluate_rules(risk_profiles, rulebook.risk_profile_rules()),
    }
    return union_with_label(results, "table_name")


def quarantine_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid records to ``<target>/clean`` and full invalid records with failure reasons to ``<target>/quarantine``."""
    target = target or new_work_path(spark, "quarantine_transactions")
    outputs = dict(
        zip(
            ("clean", "quarantine"),
            transactions.split(read_table(spark, data_dir, "raw_transactions")),
        )
    )
    published = run_in_parallel(
        spark, outputs, lambda name: publish(outputs[name], target, name)
    )
    return published["quarantine"].select(
        "record_id", "transaction_id", "amount", "status", "reasons"
    )


def quality_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction failures per hour and rule to help find the root cause of a drop in quality."""
    return transactions.count_hourly_failures(
        read_table(spark, data_dir, "raw_transactions")
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids and count the rows replayed by retried writes."""
    return transactions.find_duplicates(read_table(spark, data_dir, "raw_transactions"))


def invalid_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction records with an invalid settlement status transition."""
    return transactions.find_invalid_status_transitions(
        read_table(spark, data_dir, "raw_transactions")
    )


def topic_lake_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Reconcile transactions between the topic and the lake by booking hour.

    ``lookback`` is how far before ``as_of`` the topic's retained messages begin.
    """
    topic_transactions = parse_valid_messages(
        read_table(spark, data_dir, "topic_messages"), TRANSACTIONS
    )
    return transactions.reconcile(
        topic_transactions,
        read_table(spark, data_dir, "raw_transactions"),
        as_of - lookback,
    )
