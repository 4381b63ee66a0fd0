"""Governance jobs. Jobs that delete rows write new tables under ``target`` and leave their input intact."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clearloom.clock import DEFAULT_AS_OF, start_of_day
from clearloom.parallel import run_in_parallel
from clearloom.plans.governance import access, erasure, extracts, lineage, retention
from clearloom.plans.governance.access import EXTERNAL_ANALYST
from clearloom.plans.governance.erasure import PII_TABLES
from clearloom.plans.governance.masking import PLATFORM_POLICY, apply_masks
from clearloom.sources.lake import current_scores
from clearloom.sources.schemas import LAKE_SCHEMAS
from clearloom.sources.tables import (
    read_named_tables,
    read_table,
    read_tables,
    require_distinct_target,
    create_small_table,
)
from clearloom.sources.versioned import VersionedTable, publish
from clearloom.sources.warehouse import LAKE_LAYOUTS
from clearloom.sources.workspace import materialize, new_work_path
from clearloom.streaming import landed

_RETENTION_LANDED_TABLES = {
    "settlement_status": landed.SETTLEMENT_STATUS,
    "kyc_verdicts": landed.SCREENINGS,
    "identity_verdicts": landed.IDENTITY_VERDICTS,
}


def masked_account_balances(
    spark: SparkSession, data_dir: str, role: str = EXTERNAL_ANALYST
) -> DataFrame:
    """Return distinct account balance records with the platform masking policy applied for ``role``."""
    columns = (
        "record_id",
        "account_id",
        "customer_name",
        "balance",
        "currency",
        "last_updated",
    )
    balances = (
        read_table(spark, data_dir, "account_updates").select(*columns).distinct()
    )
    return apply_masks(
        balances, PLATFORM_POLICY.masks_for("accounts.account_balances", role)
    )


def masked_fraud_scores(
    spark: SparkSession, data_dir: str, role: str = EXTERNAL_ANALYST
) -> DataFrame:
    """Return each transaction's current fraud score with the platform masking policy applied for ``role``."""
    scores = current_scores(read_table(spark, data_dir, "fraud_scores")).select(
        "transaction_id",
        "account_id",
        col("fraud_score").try_cast("decimal(9,4)").alias("fraud_score"),
        "risk_level",
        "evaluated_at",
    )
    return apply_masks(
        scores, PLATFORM_POLICY.masks_for("risk_compliance.fraud_scores", role)
    )


def external_analyst_extract(
    spark: SparkSession,
    data_dir: str,
    user: str | None = None,
    role: str = EXTERNAL_ANALYST,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Export transactions with their merchant and risk level, applying each owning domain's masks.

    The extract is written to ``<target>/analyst_extract``. ``<target>/audit_trail`` records the requesting
    ``user`` (defaults to the Spark user), the masked columns and the row count.
    """
    target = target or new_work_path(spark, "extract")
    user = user or spark.sparkContext.sparkUser()
    tables = read_tables(
        spark, data_dir, "raw_transactions", "fraud_scores", "counterparties"
    )
    return extracts.write_masked_extract(
        extracts.build_cross_domain_view(*tables),
        target,
        "analyst_extract",
        user,
        role,
        as_of,
    )


def access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate automatic access, approval and masking rules for each logged request. Access is denied by default."""
    return access.evaluate_access_rules(
        read_table(spark, data_dir, "audit_log"), access.self_service_rules()
    )


def access_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate permission, approval deadline, escalation, card masking and audit rules for each logged request."""
    approval_hours = access.approval_hours().alias("approval_hours")
    decisions = access.evaluate_access_rules(
        read_table(spark, data_dir, "audit_log"),
        access.governance_rules(),
        approval_hours,
    )
    return decisions.select(
        "request_id",
        "allowed",
        "approval_hours",
        "escalate",
        "mask_card",
        "audit_required",
    )


def sensitive_access_trail(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Return the audit trail of read requests for PII, confidential or restricted data in the last ``days`` days."""
    return access.audit_trail(
        read_table(spark, data_dir, "audit_log"), start_of_day(as_of, days), as_of
    )


def policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables accessed with a non-compliant retention period or an unmasked PII column."""
    return access.find_policy_violations(read_table(spark, data_dir, "audit_log"))


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rewrite the lake tables without rows past their retention period, and count expired and retained rows."""
    target = target or new_work_path(spark, "retention_sweep")
    require_distinct_target(spark, data_dir, target)
    tables = read_named_tables(spark, data_dir, *LAKE_SCHEMAS)
    retained_tables = retention.kept_rows(tables, as_of)
    run_in_parallel(
        spark,
        retained_tables,
        lambda name: LAKE_LAYOUTS[name].publish(retained_tables[name], target, name),
    )
    return retention.build_retention_report(tables, as_of)


def sweep_ingested_tables(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rewrite ingested settlement status and KYC verdicts without expired rows, and count expired and retained rows.

    Reads from ``lake`` if set, otherwise ingests ``data_dir`` first. Table names and partitioning are
    preserved under ``target``, so it can be used as the ``lake`` for later reports and sweeps.
    """
    lake = lake or landed.ingest_to_new_lake(
        spark, data_dir, *_RETENTION_LANDED_TABLES.values()
    )
    target = target or new_work_path(spark, "swept_lake")
    require_distinct_target(spark, lake, target)
    tables = {
        name: table.read(spark, lake)
        for name, table in _RETENTION_LANDED_TABLES.items()
    }
    retained_tables = retention.kept_rows(tables, as_of)

    def write_table(name: str) -> None:
        table = _RETENTION_LANDED_TABLES[name]
        table.layout.publish(retained_tables[name], target, table.folder)

    run_in_parallel(spark, retained_tables, write_table)
    return retention.build_retention_report(tables, as_of, with_empty=True).select(
        lit(as_of).alias("as_of"), "*"
    )


def settlement_kyc_retention(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    first_sweep: datetime = datetime(2033, 5, 28, 12, tzinfo=UTC),
    second_sweep: datetime = datetime(2036, 5, 28, tzinfo=UTC),
    target: str | None = None,
) -> DataFrame:
    """Run two successive retention sweeps over ingested settlement status and KYC verdicts, and union the reports."""
    intermediate_lake = new_work_path(spark, "swept_lake")
    first_report = sweep_ingested_tables(
        spark, data_dir, lake, first_sweep, intermediate_lake
    )
    return first_report.union(
        sweep_ingested_tables(spark, data_dir, intermediate_lake, second_sweep, target)
    )


def dormant_master_records(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return closed accounts and inactive counterparties that are due for deletion."""
    tables = read_tables(
        spark, data_dir, "account_updates", "counterparties", "raw_transactions"
    )
    return retention.find_dormant_entities(*tables, as_of)


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Rewrite the PII tables without the customers who requested erasure.

    Each erased row is logged in ``<target>/deletion_log``. Returns the row counts per table.
    """
    target = target or new_work_path(spark, "erase_customers")
    require_distinct_target(spark, data_dir, target)
    tables = read_named_tables(spark, data_dir, *PII_TABLES)
    # Materialize the subjects so Spark knows their size and, if small, broadcasts them to avoid shuffling the tables.
    subjects = materialize(
        erasure.get_erasure_subjects(
            read_table(spark, data_dir, "audit_log"), tables["customers"]
        )
    )
    marked_tables = {
        name: erasure.mark_for_erasure(tables[name], table_spec, subjects)
        for name, table_spec in PII_TABLES.items()
    }
    output_tables = run_in_parallel(
        spark,
        marked_tables,
        lambda name: publish(
            erasure.drop_erased_rows(marked_tables[name]), target, name
        ),
    )
    VersionedTable(spark, f"{target}/deletion_log").append(
        erasure.deletion_log(marked_tables, as_of)
    )
    return erasure.summarize_erasure(tables, output_tables)


def downstream_impact(
    spark: SparkSession, data_dir: str, changed_table: str | None = None
) -> DataFrame:
    """Return the tables downstream of ``changed_table``, or of each ingested table if it is not set."""
    audit_log = read_table(spark, data_dir, "audit_log")
    if changed_table:
        return lineage.find_downstream_tables(
            lineage.build_lineage_edges(audit_log),
            create_small_table(spark, [(changed_table,)], "data_table string"),
        )
    return lineage.find_downstream_tables(
        lineage.build_lineage_edges(audit_log), lineage.get_ingested_tables(audit_log)
    )
