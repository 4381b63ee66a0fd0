"""Compliance reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DAY, DEFAULT_AS_OF
from clearloom.plans.compliance import aml, kyc, screening
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.topics import KYC_VERDICTS, parse_valid_messages
from clearloom.sources.versioned import publish
from clearloom.streaming import landed


def kyc_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count risk profiles by KYC status and score band."""
    return kyc.count_by_status(read_table(spark, data_dir, "risk_profiles"))


def kyc_expiring(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF + DAY,
    days: int = 30,
    lake: str | None = None,
) -> DataFrame:
    """Return KYC approvals that have expired or will expire within ``days``.

    If ``lake`` is set, reads the ingested verdicts from it instead of parsing the raw messages.
    """
    if lake:
        return kyc.find_expiring_approvals(
            landed.IDENTITY_VERDICTS.read(spark, lake), as_of, days
        )
    messages = read_table(spark, data_dir, "topic_messages")
    return kyc.find_expiring_approvals(
        parse_valid_messages(messages, KYC_VERDICTS), as_of, days
    )


def invalid_kyc_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KYC status transitions that skip or reverse a step of the verification process."""
    return kyc.find_invalid_kyc_transitions(
        read_table(spark, data_dir, "risk_profiles")
    )


def unreviewed_fraud_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return fraud scores above 0.9 that were not reviewed within two hours."""
    return aml.find_unreviewed_alerts(
        *read_tables(spark, data_dir, "fraud_scores", "audit_log"), as_of
    )


def suspicious_activity_filing(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Build quarterly anti-money-laundering (AML) cases per account, with evidence and disposition.

    If ``target`` is set, also writes them to ``<target>/suspicious_activity``, partitioned by quarter.
    """
    tables = read_tables(
        spark, data_dir, "raw_transactions", "fraud_scores", "account_updates"
    )
    cases = aml.build_quarterly_filing(*tables, as_of)
    return (
        publish(cases, target, "suspicious_activity", ["quarter_start"])
        if target
        else cases
    )


def sanctions_kyc_screening(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return transactions booked while their account had a sanctions match, an AML flag, or unapproved or expired KYC.

    Reads from ``lake`` if set, otherwise ingests ``data_dir`` first. Writes ``<target>/screening_findings``.
    """
    tables = landed.read_landed(
        spark,
        data_dir,
        lake,
        landed.TRANSACTIONS,
        landed.SCREENINGS,
        landed.IDENTITY_VERDICTS,
    )
    return publish(
        screening.build_screening_findings(*tables), target, "screening_findings"
    )
