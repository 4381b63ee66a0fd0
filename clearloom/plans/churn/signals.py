"""Churn signal queries over the domain graphs, and the ontology's inference rules for those signals."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from clearloom.operators.joins import splittable_join
from clearloom.operators.patterns import Var, subject_patterns, match_patterns
from clearloom.operators.shapes import union_with_label
from clearloom.plans.graph.mappings import RISK, TRANSACTIONS
from clearloom.plans.graph.questions import (
    CUSTOMER,
    PROFILE,
    RISK_SCORE,
    get_known_customers,
)
from clearloom.plans.graph.store import Graphs

HIGH_SCORE_THRESHOLD = Decimal("0.8")
FAILURE_THRESHOLD = 2
ESCALATION_THRESHOLD = 3

SUPER_PROPERTIES = {
    "hasFailedTransaction": "hasRiskSignal",
    "hasEscalation": "hasDissatisfactionSignal",
}

_EVENT = Var("event")


def get_risk_scores(graphs: Graphs, **properties: Var) -> DataFrame:
    """Return the ``customer``, ``risk_score`` and requested ``properties`` of each risk profile."""
    profile_patterns = subject_patterns(
        graphs[RISK], PROFILE, riskScore=RISK_SCORE, forCustomer=CUSTOMER, **properties
    )
    return match_patterns(*profile_patterns).drop(PROFILE.name)


def get_max_risk_scores(graphs: Graphs) -> DataFrame:
    return (
        get_risk_scores(graphs)
        .groupBy("customer")
        .agg(F.max("risk_score").alias("risk_score"))
    )


def failures(
    graphs: Graphs, dated: bool = True, since: datetime | None = None
) -> DataFrame:
    """Return failed payments as ``event`` and ``customer`` columns.

    If ``dated``, include ``happened_at`` and apply ``since`` as an optional inclusive lower bound.
    """
    date_property = (
        {"transactionDate": Var("happened_at", "timestamp", since=since)}
        if dated
        else {}
    )
    return match_patterns(
        *subject_patterns(
            graphs[TRANSACTIONS],
            _EVENT,
            transactionStatus="failed",
            **date_property,
            transactionDebtor=CUSTOMER
        )
    )


def escalations(
    graphs: Graphs, dated: bool = True, since: datetime | None = None
) -> DataFrame:
    """Return escalated tickets as ``event`` and ``customer`` columns.

    If ``dated``, include ``happened_at`` and apply ``since`` as an optional inclusive lower bound.
    """
    date_property = (
        {"createdDate": Var("happened_at", "timestamp", since=since)} if dated else {}
    )
    return match_patterns(
        *subject_patterns(
            graphs[RISK],
            _EVENT,
            escalationFlag="true",
            **date_property,
            forCustomer=CUSTOMER
        )
    )


def count_per_customer(events: DataFrame, count_col: str) -> DataFrame:
    """Count distinct events per customer.

    Aggregating before the join avoids fan-out between failures, tickets and profiles.
    """
    return (
        events.select("event", "customer")
        .distinct()
        .groupBy("customer")
        .agg(count("*").alias(count_col))
    )


def infer_triples(graphs: Graphs) -> DataFrame:
    """Apply the inference rules to known customers and return the derived triples.

    No rule depends on another's output except through ``SUPER_PROPERTIES``, so a single pass is sufficient.
    """
    signal_events = union_with_label(
        {
            "hasFailedTransaction": failures(graphs, dated=False),
            "hasEscalation": escalations(graphs, dated=False),
        },
        "signal",
    )
    signal_events = splittable_join(
        signal_events, get_known_customers(graphs), ["customer"], "left_semi"
    )
    signal = col("signal")
    super_property = coalesce(
        *(when(signal == child, parent) for child, parent in SUPER_PROPERTIES.items())
    )
    signal_triples = signal_events.select(
        "customer", explode(array(signal, super_property)), "event"
    )

    tag_rules = {
        "at_risk": col("failures") >= FAILURE_THRESHOLD,
        "dissatisfied": col("escalations") >= ESCALATION_THRESHOLD,
        "churn_risk": (col("risk_score") > HIGH_SCORE_THRESHOLD)
        & (col("failures") > 0),
    }
    tag_triples = (
        signal_events.groupBy("customer")
        .agg(
            count_if(signal == "hasFailedTransaction").alias("failures"),
            count_if(signal == "hasEscalation").alias("escalations"),
        )
        .join(get_max_risk_scores(graphs), "customer", "left")
        .select(
            "customer",
            lit("tag"),
            explode(array(*(when(rule, tag) for tag, rule in tag_rules.items()))),
        )
        .dropna()
    )
    return signal_triples.union(tag_triples).toDF("subject", "predicate", "object")
