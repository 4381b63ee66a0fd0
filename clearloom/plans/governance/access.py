"""Access and compliance rules, evaluated in batch over request logs.

A rule is a named Boolean column. Null is treated as false, so access is denied by default.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from clearloom.sources.audit import requests

EXTERNAL_ANALYST = "external-analyst"

# Roles allowed to see unmasked card numbers.
CARD_ROLES = ("payments-analyst", "payments-manager")

# PII columns that must never be served unmasked.
PII_COLUMNS = ("account_id", "ssn", "account_holder_name")

# Legal retention periods in days: one to ten years, with ten required for anti-money-laundering data.
MIN_RETENTION = 365
MAX_RETENTION = 3650
RISK_RETENTION = 3650


def _has_action(*actions: str) -> Column:
    return col("request_action").isin(*actions)


def _has_role(*roles: str) -> Column:
    return col("user_role").isin(*roles)


def _has_classification(*classifications: str) -> Column:
    return col("data_classification").isin(*classifications)


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def self_service_rules() -> dict[str, Column]:
    """Return the rules for automatic access, data owner approval and PII masking."""
    is_unrestricted_read = (
        _has_action("read")
        & _has_classification("public")
        & ~_is_true(col("requires_approval"))
    )
    is_pii_requested = arrays_overlap(
        "columns_requested", lit(["account_id", "account_holder_name"])
    )
    return {
        "allowed": is_unrestricted_read & _has_role("internal-analyst", "fraud-team"),
        "needs_approval": _has_action("write")
        | _has_classification("pii", "confidential"),
        "mask_pii": _has_role(EXTERNAL_ANALYST) & is_pii_requested,
    }


def governance_rules() -> dict[str, Column]:
    """Return the rules for role-based access, contractor escalation, card masking and auditing."""
    is_allowed_analyst_read = (
        _has_role("analyst") & _has_action("read") & ~_has_classification("restricted")
    )
    return {
        "allowed": _has_role("data-owner", "admin")
        | is_allowed_analyst_read
        | is_erasure_request(),
        "escalate": _has_role("contractor") & (col("data_domain") == "risk_compliance"),
        "mask_card": array_contains("columns_requested", "card_number")
        & ~_is_true(_has_role(*CARD_ROLES)),
        "audit_required": _has_action("read")
        & _has_classification("pii", "confidential", "restricted"),
    }


def is_erasure_request() -> Column:
    return (
        _has_role("privacy-officer")
        & _has_action("delete")
        & _has_classification("pii")
        & col("subject_id").isNotNull()
    )


def approval_hours() -> Column:
    """Return the data owner's approval deadline in hours, or null if no approval is needed."""
    return when(_has_action("read") & _has_classification("restricted"), 2).when(
        _has_action("write") & _has_classification("confidential", "restricted"), 1
    )


def evaluate_access_rules(
    audit_log: DataFrame, rules: Mapping[str, Column], *extra_columns: Column
) -> DataFrame:
    """Return one row per request with a non-null Boolean column per rule, plus any ``extra_columns``."""
    return requests(
        audit_log,
        *(_is_true(rule).alias(name) for name, rule in rules.items()),
        *extra_columns
    )


def audit_trail(audit_log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return requests in ``[start, end)`` that require auditing, with their outcome."""
    in_period = (col("requested_at") >= start) & (col("requested_at") < end)
    unmasked_columns = array_except(
        *(coalesce(name, array()) for name in ("columns_requested", "columns_masked"))
    )
    return requests(
        audit_log.filter(in_period & governance_rules()["audit_required"]),
        "requested_at",
        "user_id",
        "user_role",
        "data_table",
        "data_classification",
        "status",
        col("approval.decided_by").alias("decided_by"),
        sort_array(unmasked_columns).alias("columns_unmasked"),
        "rows_returned",
    )


def find_policy_violations(audit_log: DataFrame) -> DataFrame:
    """Summarize the retention and unmasked PII violations found in requests, per table."""
    retention_days = col("table_retention_days")
    violation_rules = {
        ("short_retention", ""): retention_days < MIN_RETENTION,
        ("long_retention", ""): retention_days > MAX_RETENTION,
        ("risk_retention", ""): (retention_days < RISK_RETENTION)
        & (col("data_domain") == "risk_compliance"),
    }
    for column in PII_COLUMNS:
        is_masked = _is_true(array_contains("columns_masked", column))
        violation_rules["unmasked_pii", column] = (
            array_contains("columns_requested", column) & ~is_masked
        )
    violation_structs = (
        when(
            condition,
            struct(lit(violation).alias("violation"), lit(column).alias("column_name")),
        )
        for (violation, column), condition in violation_rules.items()
    )
    return (
        audit_log.select(
            "request_id",
            "requested_at",
            "data_table",
            inline(array(*violation_structs)),
        )
        .filter(col("violation").isNotNull())
        .groupBy("data_table", "violation", "column_name")
        .agg(
            count_distinct("request_id").alias("request_count"),
            F.max("requested_at").alias("last_seen"),
        )
    )
