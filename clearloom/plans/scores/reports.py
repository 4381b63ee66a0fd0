"""Reports over current transactions and their current scores.

Deduplicating to the latest version partitions both tables by ``transaction_id``, so the join needs no extra shuffle.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from clearloom.clock import DAY, start_of_day
from clearloom.functions.numbers import rounded_percent
from clearloom.functions.risk import fraud_decision, label_by_threshold
from clearloom.operators.joins import splittable_join
from clearloom.operators.timeline import with_window_columns
from clearloom.sources.lake import (
    SCORE_ORDER,
    Bookings,
    filter_committed_as_of,
    current_scores,
)

# The analyst export derives its own risk levels, on a coarser scale than the scoring service's.
EXPORT_RISK_THRESHOLDS = {"CRITICAL": 0.9, "HIGH": 0.7}

# Floating-point means vary with summation order, so a mean must exceed a threshold by more than this tolerance.
_MEAN_TOLERANCE = 1e-9


def get_largest_transactions(
    raw_transactions: DataFrame,
    since: datetime,
    amount_threshold: float = 1000,
    limit: int = 100,
) -> DataFrame:
    return (
        Bookings.after(raw_transactions, since, col("amount") > amount_threshold)
        .transactions()
        .select("transaction_id", "amount", "merchant_id", "status")
        .orderBy(desc("amount"), "transaction_id")
        .limit(limit)
    )


def get_top_scoring_transactions(
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    booked_after: datetime,
    limit: int = 10_000,
) -> DataFrame:
    """Return the highest-scoring transactions, with ``risk_level`` recomputed from ``EXPORT_RISK_THRESHOLDS``."""
    risk_level = label_by_threshold(
        "fraud_score", EXPORT_RISK_THRESHOLDS, otherwise="LOW"
    )
    return (
        Bookings.after(raw_transactions, booked_after)
        .scored(fraud_scores)
        .select(
            "transaction_id",
            "amount",
            "merchant_id",
            "fraud_score",
            risk_level.alias("risk_level"),
        )
        .orderBy(desc("fraud_score"), "transaction_id")
        .limit(limit)
    )


def decisions(
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    booked_after: datetime,
    evaluated_after: datetime,
) -> DataFrame:
    """Assign BLOCK or ALLOW to each scored transaction based on its supplied risk level, regardless of the score."""
    return (
        Bookings.after(raw_transactions, booked_after)
        .scored(fraud_scores.filter(col("evaluated_at") > evaluated_after))
        .select("transaction_id", "merchant_id", "amount", "fraud_score", "risk_level")
        .withColumn("decision", fraud_decision("risk_level"))
    )


def build_fraud_audit(
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    start: datetime,
    end: datetime,
    score_threshold: float = 0.9,
) -> DataFrame:
    """Return transactions booked in ``[start, end)`` whose score, after corrections, exceeds ``score_threshold``."""
    return (
        Bookings(raw_transactions, start, end)
        .scored(fraud_scores)
        .filter(col("fraud_score") > score_threshold)
        .select("transaction_id", "amount", "fraud_score", "evaluated_at")
    )


def build_daily_score_summary(fraud_scores: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize the day's high and critical scores. Always returns one row, even if there are no scores."""
    day_start = start_of_day(as_of)
    critical_count, high_count = (
        count_if(col("risk_level") == level) for level in ("CRITICAL", "HIGH")
    )
    return current_scores(fraud_scores.filter(col("evaluated_at") >= day_start)).agg(
        lit(day_start.date()).alias("report_date"),
        count("*").alias("total_transactions"),
        critical_count.alias("critical_count"),
        high_count.alias("high_count"),
        rounded_percent(critical_count + high_count, count("*")).alias("pct_high_risk"),
    )


def compute_score_distribution(fraud_scores: DataFrame, as_of: datetime) -> DataFrame:
    return (
        current_scores(fraud_scores.filter(col("evaluated_at") > as_of - DAY))
        .groupBy("fraud_score", "risk_level")
        .agg(count("*").alias("score_count"))
    )


def find_suspicious_merchants(
    counterparties: DataFrame,
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    as_of: datetime,
    credit_limit_threshold: float = 50_000,
    score_threshold: float = 0.5,
) -> DataFrame:
    """Find active, high-limit merchants with a high 24-hour mean score. Unscored transactions only count toward totals."""
    suspicious_activity = (
        Bookings.after(raw_transactions, as_of - DAY)
        .scored(fraud_scores, "left")
        .groupBy(col("merchant_id").alias("counterparty_id"))
        .agg(
            count("*").alias("transaction_count_24h"),
            F.sum("amount").alias("total_amount_24h"),
            avg("fraud_score").alias("avg_fraud_score"),
        )
        .filter(col("avg_fraud_score") - score_threshold > _MEAN_TOLERANCE)
    )
    high_limit_merchants = counterparties.filter(
        (col("status") == "ACTIVE") & (col("credit_limit") > credit_limit_threshold)
    )
    return high_limit_merchants.select(
        "counterparty_id", "counterparty_name", "credit_limit"
    ).join(suspicious_activity, "counterparty_id")


def get_flagged_account_history(
    fraud_scores: DataFrame, known_at: datetime
) -> DataFrame:
    """Return scores as of ``known_at``, with sequence numbers, for accounts that currently have a critical score."""
    latest_scores = current_scores(fraud_scores)
    snapshot = filter_committed_as_of(fraud_scores, known_at)
    flagged_accounts = (
        latest_scores.filter(col("risk_level") == "CRITICAL")
        .select("account_id")
        .distinct()
    )
    score_history = current_scores(snapshot).join(
        latest_scores.select(
            "transaction_id", col("fraud_score").alias("current_score")
        ),
        "transaction_id",
    )
    flagged_history = splittable_join(
        score_history.drop("ingest_timestamp"),
        flagged_accounts,
        ["account_id"],
        "left_semi",
    )
    return with_window_columns(
        flagged_history,
        ["account_id"],
        SCORE_ORDER,
        running={"sequence_no": lit(1)},
        like=snapshot,
    ).select(
        "transaction_id",
        "account_id",
        "sequence_no",
        "fraud_score",
        "risk_level",
        "reasons",
        "evaluated_at",
        "current_score",
    )
