"""Analytical queries over the domain RDF graphs.

Properties can be multi-valued, e.g. when a customer registered under two names. In that case the
result has one row per combination of values.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from clearloom.functions.numbers import MONEY, SCORE
from clearloom.functions.rdf import RDF_TYPE
from clearloom.operators.joins import splittable_join
from clearloom.operators.patterns import Var, subject_patterns, match_patterns
from clearloom.operators.shapes import union_all
from clearloom.operators.versions import top_per_key
from clearloom.plans.graph.mappings import ACCOUNTS, RISK, TRANSACTIONS
from clearloom.plans.graph.store import Graphs

CUSTOMER = Var("customer")
NAME = Var("customer_name")
EMAIL = Var("customer_email")
PAYMENT = Var("payment")
PAID_AT = Var("transaction_date", "timestamp")
COUNTERPARTY = Var("counterparty")
PROFILE = Var("risk_profile")
RISK_SCORE = Var("risk_score", SCORE)
RISK_LEVEL = Var("risk_level")
COMPLIANCE = Var("compliance_status")


def get_known_customers(graphs: Graphs, **properties: Var) -> DataFrame:
    """Return each registered ``customer`` with the requested properties."""
    return match_patterns(
        *subject_patterns(graphs[ACCOUNTS], CUSTOMER, "Customer", **properties)
    )


def get_customer_emails(graphs: Graphs) -> DataFrame:
    return match_patterns(
        *subject_patterns(graphs[ACCOUNTS], CUSTOMER, customerEmail=EMAIL)
    )


def count_entities(graphs: Graphs) -> DataFrame:
    """Count entities and their triples per graph and class.

    Collecting a subject's classes forces each task to sort all its triples, so it is only done when the class is
    unknown. Other triples are counted directly: a single-class subject has exactly one ``rdf:type`` triple.
    """
    triples = union_all(graph.triples_with_class() for graph in graphs.values())
    is_type = col("predicate") == RDF_TYPE
    known_class_counts = (
        triples.filter(col("sole_class").isNotNull())
        .groupBy("graph", col("sole_class").alias("entity_class"))
        .agg(count_if(is_type).alias("entities"), count("*").alias("triples"))
    )
    collected_class_counts = (
        triples.filter(col("sole_class").isNull())
        .groupBy("graph", "subject")
        .agg(
            collect_set(when(is_type, col("object"))).alias("classes"),
            count("*").alias("triples"),
        )
        .select(
            "graph",
            explode("classes").alias("entity_class"),
            lit(1).alias("entities"),
            "triples",
        )
    )
    return (
        union_all([known_class_counts, collected_class_counts])
        .groupBy("graph", "entity_class")
        .agg(
            F.sum("entities").alias("entity_count"),
            F.sum("triples").alias("triple_count"),
        )
    )


def audit_customer_links(graphs: Graphs) -> DataFrame:
    """Return customer IRIs referenced by other domains but missing from the accounts graph, with link counts."""
    links = union_all(
        [
            graphs[TRANSACTIONS].triples("transactionDebtor"),
            graphs[RISK].triples("forCustomer"),
        ]
    )
    return (
        links.groupBy("graph", "predicate", col("object").alias("customer"))
        .agg(count("*").alias("link_count"), F.min("subject").alias("first_subject"))
        .join(get_known_customers(graphs), "customer", "left_anti")
    )


def build_counterparty_directory(graphs: Graphs) -> DataFrame:
    """Return named counterparties with their latest provenance and, if known, their type."""
    patterns = subject_patterns(
        graphs[TRANSACTIONS],
        COUNTERPARTY,
        "Counterparty",
        counterpartyName=Var("counterparty_name"),
        sourceSystem=Var("source_system"),
        sourceIngestionTime=Var("ingested_at", "timestamp"),
        counterpartyType=Var("counterparty_type", optional=True),
    )
    matches = match_patterns(*patterns)
    latest_matches = matches.groupBy(*matches.drop("ingested_at").columns).agg(
        F.max("ingested_at").alias("ingested_at")
    )
    return latest_matches.select(*matches.columns)


def build_customer_overview(graphs: Graphs) -> DataFrame:
    """Join customers to their rated risk profiles. Payments are pre-aggregated so fan-out cannot inflate counts."""
    customers = splittable_join(
        get_known_customers(graphs, customerName=NAME),
        get_customer_emails(graphs),
        ["customer"],
    )
    ratings = match_patterns(
        *subject_patterns(
            graphs[RISK],
            PROFILE,
            forCustomer=CUSTOMER,
            riskLevel=RISK_LEVEL,
            riskScore=RISK_SCORE,
        )
    )
    payment_counts = (
        match_patterns(
            *subject_patterns(graphs[TRANSACTIONS], PAYMENT, transactionDebtor=CUSTOMER)
        )
        .groupBy("customer")
        .agg(count("*").alias("transaction_count"))
    )
    return splittable_join(
        customers, splittable_join(ratings, payment_counts, ["customer"]), ["customer"]
    ).select(
        *customers.columns,
        "risk_profile",
        "risk_level",
        "risk_score",
        "transaction_count"
    )


def find_account_payment_paths(graphs: Graphs) -> DataFrame:
    """Return every path from an account through its owner to one of the owner's payments."""
    accounts = subject_patterns(
        graphs[ACCOUNTS],
        Var("account"),
        accountOwner=CUSTOMER,
        accountBalance=Var("balance", MONEY),
    )
    owners = subject_patterns(graphs[ACCOUNTS], CUSTOMER, "Customer")
    payments = subject_patterns(
        graphs[TRANSACTIONS], PAYMENT, transactionDebtor=CUSTOMER
    )
    return match_patterns(*accounts, *owners, *payments).select(
        "customer", "account", "balance", "payment"
    )


def get_recent_payments(graphs: Graphs, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most recent payments per debtor, including debtors that are not known customers."""
    payments = match_patterns(
        *subject_patterns(
            graphs[TRANSACTIONS],
            PAYMENT,
            transactionDebtor=CUSTOMER,
            transactionAmount=Var("amount", MONEY, needed=top_n),
            transactionStatus=Var("status", needed=top_n),
            transactionDate=replace(PAID_AT, needed=-top_n),
            sourceSystem=Var("source_system"),
        )
    )
    recent_payments = top_per_key(
        payments,
        ["customer"],
        [desc("transaction_date"), "payment", "status", "amount"],
        top_n,
    )
    return recent_payments.select(
        "customer", "payment", "amount", "status", "transaction_date", "source_system"
    )


def find_repeated_failures(graphs: Graphs) -> DataFrame:
    """Return pairs of known customers and named counterparties with more than one failed payment."""
    transactions = graphs[TRANSACTIONS]
    failure_patterns = subject_patterns(
        transactions,
        PAYMENT,
        transactionStatus="failed",
        transactionDebtor=CUSTOMER,
        transactionCreditor=COUNTERPARTY,
    )
    pairs = (
        match_patterns(*failure_patterns)
        .groupBy("customer", "counterparty")
        .agg(count("*").alias("failure_count"))
        .filter(col("failure_count") > 1)
    )
    counterparties = match_patterns(
        *subject_patterns(
            transactions, COUNTERPARTY, "Counterparty", counterpartyName=Var("name")
        )
    )
    known_customer_pairs = splittable_join(
        pairs, get_known_customers(graphs), ["customer"], "left_semi"
    )
    return splittable_join(
        known_customer_pairs, counterparties, ["counterparty"], "left_semi"
    ).select(*pairs.columns)


def build_watchlist(
    graphs: Graphs, levels: Sequence[str] = ("HIGH", "CRITICAL")
) -> DataFrame:
    """Return scored profiles at the given risk levels, with one row per profile and customer email."""
    patterns = subject_patterns(
        graphs[RISK],
        PROFILE,
        riskLevel=RISK_LEVEL,
        riskScore=RISK_SCORE,
        forCustomer=CUSTOMER,
        fraudFlagsCount=Var("fraud_flags_count", "int", optional=True),
        lastReviewDate=Var("last_review_date", "timestamp", optional=True),
    )
    profiles = match_patterns(*patterns).filter(col("risk_level").isin(*levels))
    return (
        splittable_join(profiles, get_customer_emails(graphs), ["customer"])
        .select(
            "risk_profile",
            "customer_email",
            "risk_level",
            "risk_score",
            "fraud_flags_count",
            "last_review_date",
        )
        .distinct()
    )


def find_compliance_violations(
    graphs: Graphs, statuses: Sequence[str] = ("NON_COMPLIANT", "SUSPENDED")
) -> DataFrame:
    """Return profiles in the given statuses, with KYC status, risk level and review notes where available."""
    patterns = subject_patterns(
        graphs[RISK],
        PROFILE,
        complianceStatus=COMPLIANCE,
        kycStatus=Var("kyc_status", optional=True),
        riskLevel=replace(RISK_LEVEL, optional=True),
        reviewNotes=Var("review_notes", optional=True),
    )
    return match_patterns(*patterns).filter(col("compliance_status").isin(*statuses))
