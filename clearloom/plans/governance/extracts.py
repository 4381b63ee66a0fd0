"""Masked data extracts for external users, with audit logging."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from clearloom.plans.governance.masking import (
    apply_masks,
    get_extract_masks,
    get_masked_columns,
)
from clearloom.sources.lake import current_scores, current_transactions
from clearloom.sources.versioned import VersionedTable, publish


def build_cross_domain_view(
    raw_transactions: DataFrame, fraud_scores: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Left join current transactions to their merchant and risk level. The result is not masked."""
    merchants = counterparties.select(
        col("counterparty_id").alias("merchant_id"), "counterparty_name", "credit_limit"
    )
    return (
        current_transactions(raw_transactions)
        .join(
            current_scores(fraud_scores).select("transaction_id", "risk_level"),
            "transaction_id",
            "left",
        )
        .join(merchants, "merchant_id", "left")
        .select(
            "transaction_id",
            "account_id",
            "account_holder_name",
            *merchants.columns,
            "amount",
            "booking_timestamp",
            "status",
            "risk_level",
        )
    )


def write_masked_extract(
    df: DataFrame,
    target: str,
    table_name: str,
    user: str,
    role: str,
    requested_at: datetime,
) -> DataFrame:
    """Write rows, masked for the role, to ``<target>/<name>`` and note it in ``<target>/audit_trail``."""
    role_masks = get_extract_masks(role)
    extract = publish(apply_masks(df, role_masks), target, table_name)
    audit_entry = extract.agg(
        lit(requested_at).alias("requested_at"),
        lit(user).alias("user_id"),
        lit(role).alias("user_role"),
        lit(table_name).alias("data_table"),
        lit(get_masked_columns(df, role_masks))
        .cast("array<string>")
        .alias("columns_masked"),
        count("*").alias("rows_returned"),
    )
    VersionedTable(df.sparkSession, f"{target}/audit_trail").append(audit_entry)
    return extract
