"""Churn reports across the accounts, transactions and risk graphs."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from clearloom.functions.numbers import mean_amount, coalesce_zero
from clearloom.functions.risk import label_by_threshold
from clearloom.operators.joins import splittable_join
from clearloom.operators.versions import top_per_key
from clearloom.plans.churn import signals
from clearloom.plans.churn.signals import (
    HIGH_SCORE_THRESHOLD,
    ESCALATION_THRESHOLD,
    count_per_customer,
)
from clearloom.plans.graph.questions import (
    COMPLIANCE,
    NAME,
    RISK_LEVEL,
    get_customer_emails,
    get_known_customers,
)
from clearloom.plans.graph.store import Graphs

# The score above which each action is recommended.
ACTION_THRESHOLDS = {
    "IMMEDIATE_OUTREACH": Decimal("0.95"),
    "ESCALATE_TO_RETENTION": Decimal("0.85"),
}
ELEVATED_SCORE = Decimal("0.6")

FAILURES = "failed_transaction_count"
ESCALATIONS = "escalation_count"


def get_highest_risk_customers(
    graphs: Graphs, since: datetime, limit: int = 50
) -> DataFrame:
    """Return the highest-risk customers with a failed payment strictly after ``since``, with recommended actions.

    A row can be in the top ``limit`` only if its name, email and rating are each among the customer's first
    ``limit``. Limiting these inputs before the join gives the same result and bounds the fan-out for
    customers with many registrations.
    """
    rating_order = (desc("risk_score"), "risk_level", "compliance_status")
    ratings = signals.get_risk_scores(
        graphs, riskLevel=RISK_LEVEL, complianceStatus=COMPLIANCE
    )
    ratings = ratings.filter(col("risk_score") > HIGH_SCORE_THRESHOLD).distinct()
    names = get_known_customers(graphs, customerName=NAME)
    return (
        _count_failures_after(graphs, since)
        .join(top_per_key(ratings, ["customer"], rating_order, limit), "customer")
        .join(top_per_key(names, ["customer"], ["customer_name"], limit), "customer")
        .join(
            top_per_key(
                get_customer_emails(graphs), ["customer"], ["customer_email"], limit
            ),
            "customer",
        )
        .select(
            "customer",
            "customer_name",
            "customer_email",
            "risk_score",
            "risk_level",
            "compliance_status",
            FAILURES,
            col("risk_score").alias("max_risk_score"),
            label_by_threshold(
                "risk_score", ACTION_THRESHOLDS, otherwise="MONITOR"
            ).alias("recommended_action"),
        )
        .orderBy(
            desc("risk_score"),
            "customer",
            "customer_name",
            "customer_email",
            "risk_level",
            "compliance_status",
        )
        .limit(limit)
    )


def summarize_by_action(report: DataFrame) -> DataFrame:
    """Compute row counts and score statistics per recommended action, plus a grand total row labeled ALL."""
    return (
        report.rollup("recommended_action")
        .agg(
            count("*").alias("row_count"),
            mean_amount("risk_score").alias("avg_risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            F.min("risk_score").alias("min_risk_score"),
        )
        .fillna({"recommended_action": "ALL"})
    )


def find_candidates(graphs: Graphs, since: datetime) -> DataFrame:
    """Return all high risk scores of customers with a failed payment strictly after ``since``."""
    return _join_names_and_high_scores(graphs, _count_failures_after(graphs, since))


def find_escalated_candidates(graphs: Graphs, since: datetime) -> DataFrame:
    """Return all high risk scores of customers with a failed payment and at least ``ESCALATION_THRESHOLD`` escalations.

    Only signals at or after ``since`` are counted.
    """
    failure_counts, escalation_counts = _count_recent_signals(graphs, since)
    return _join_names_and_high_scores(
        graphs,
        failure_counts.join(
            escalation_counts.filter(col(ESCALATIONS) >= ESCALATION_THRESHOLD),
            "customer",
        ),
    )


def assign_tiers(graphs: Graphs, since: datetime) -> DataFrame:
    """Return each rated customer's maximum risk score, signal counts at or after ``since``, and churn tier."""
    failure_counts, escalation_counts = _count_recent_signals(graphs, since)
    return (
        signals.get_max_risk_scores(graphs)
        .join(get_known_customers(graphs), "customer")
        .join(failure_counts, "customer", "left")
        .join(escalation_counts, "customer", "left")
        .withColumns({name: coalesce_zero(name) for name in (FAILURES, ESCALATIONS)})
        .withColumn(
            "churn_tier", churn_tier(col(FAILURES), col(ESCALATIONS), col("risk_score"))
        )
    )


def churn_tier(
    failure_count: Column, escalation_count: Column, score: Column
) -> Column:
    """Return the outreach priority tier, or null if no outreach is needed."""
    has_failures = failure_count > 0
    is_dissatisfied = escalation_count >= ESCALATION_THRESHOLD
    is_high_risk = score > HIGH_SCORE_THRESHOLD
    return (
        when(has_failures & is_dissatisfied & is_high_risk, "CRITICAL")
        .when(has_failures & is_dissatisfied & (score >= ELEVATED_SCORE), "HIGH")
        .when(
            is_high_risk
            & (
                is_dissatisfied
                | (has_failures & (escalation_count == ESCALATION_THRESHOLD - 1))
            ),
            "MEDIUM",
        )
    )


def _count_failures_after(graphs: Graphs, cutoff: datetime) -> DataFrame:
    return count_per_customer(
        signals.failures(graphs, since=cutoff + cutoff.resolution), FAILURES
    )


def _count_recent_signals(
    graphs: Graphs, since: datetime
) -> tuple[DataFrame, DataFrame]:
    return (
        count_per_customer(signals.failures(graphs, since=since), FAILURES),
        count_per_customer(signals.escalations(graphs, since=since), ESCALATIONS),
    )


def _join_names_and_high_scores(graphs: Graphs, counts: DataFrame) -> DataFrame:
    high_scores = (
        signals.get_risk_scores(graphs)
        .filter(col("risk_score") > HIGH_SCORE_THRESHOLD)
        .distinct()
    )
    names = get_known_customers(graphs, customerName=NAME)
    return splittable_join(
        names, counts.join(high_scores, "customer"), ["customer"]
    ).select("customer", "customer_name", "risk_score", *counts.columns[1:])
