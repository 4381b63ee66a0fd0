"""Reports that join the lake's transactions, fraud scores and merchants."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DAY, DEFAULT_AS_OF, start_of_day, previous_month_range
from clearloom.plans.scores import reports
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.versioned import publish


def large_transactions(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2026, 4, 23, tzinfo=UTC),
    limit: int = 100,
) -> DataFrame:
    """Return the largest transactions above 1000 booked after ``since``, with corrections applied."""
    return reports.get_largest_transactions(
        read_table(spark, data_dir, "raw_transactions"), since, limit=limit
    )


def fraud_analysis_export(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
    limit: int = 10_000,
) -> DataFrame:
    """Write the past week's highest-scoring transactions to ``<target>/fraud_analysis``, replacing the previous output."""
    transactions, scores = read_tables(
        spark, data_dir, "raw_transactions", "fraud_scores"
    )
    return publish(
        reports.get_top_scoring_transactions(
            transactions, scores, start_of_day(as_of, 7), limit
        ),
        target,
        "fraud_analysis",
    )


def fraud_decisions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return BLOCK or ALLOW decisions for the past week's transactions, using scores from the past 30 days."""
    evaluated_after = start_of_day(as_of, 30)
    transactions = read_table(spark, data_dir, "raw_transactions")
    scores = read_table(spark, data_dir, "fraud_scores", since=evaluated_after)
    return reports.decisions(
        transactions, scores, start_of_day(as_of, 7), evaluated_after
    )


def fraud_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    score_threshold: float = 0.9,
) -> DataFrame:
    """Build an audit report of last month's transactions with a fraud score above ``score_threshold``."""
    transactions, scores = read_tables(
        spark, data_dir, "raw_transactions", "fraud_scores"
    )
    return reports.build_fraud_audit(
        transactions, scores, *previous_month_range(as_of), score_threshold
    )


def daily_risk_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the transactions scored today as high or critical risk."""
    return reports.build_daily_score_summary(
        read_table(spark, data_dir, "fraud_scores", since=start_of_day(as_of)), as_of
    )


def score_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the distribution of fraud scores and risk levels over the past 24 hours."""
    return reports.compute_score_distribution(
        read_table(spark, data_dir, "fraud_scores", since=as_of - DAY), as_of
    )


def risky_merchants(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find active merchants with a high credit limit and a high mean fraud score over the past 24 hours."""
    tables = read_tables(
        spark, data_dir, "counterparties", "raw_transactions", "fraud_scores"
    )
    return reports.find_suspicious_merchants(*tables, as_of)


def account_risk_history(
    spark: SparkSession,
    data_dir: str,
    known_at: datetime = datetime(2026, 4, 20, 23, 59, 59, tzinfo=UTC),
) -> DataFrame:
    """Return the point-in-time score history of currently flagged accounts, for investigations."""
    return reports.get_flagged_account_history(
        read_table(spark, data_dir, "fraud_scores"), known_at
    )
