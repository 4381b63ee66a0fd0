"""Right-to-be-forgotten erasure across domains that identify a person by different keys."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clearloom.functions.identity import PERSON_KEY, person_key
from clearloom.operators.joins import splittable_join
from clearloom.operators.shapes import union_with_label
from clearloom.plans.governance.access import is_erasure_request
from clearloom.plans.payments.parties import CUSTOMER_KEY


@dataclass(frozen=True)
class PiiTable:
    """A table's row id column and the keys that identify a person: customer id, email and KYC id, or both."""

    row_id: str
    has_customer_id: bool = False
    person_columns: tuple[str, str] | None = None


PII_TABLES = {
    "customers": PiiTable(
        "customer_id", has_customer_id=True, person_columns=("email", "kyc_id")
    ),
    "support_tickets": PiiTable("ticket_id", has_customer_id=True),
    "account_updates": PiiTable("record_id", has_customer_id=True),
    "customer_accounts": PiiTable("account_id", person_columns=CUSTOMER_KEY),
    "payments": PiiTable("transaction_id", person_columns=CUSTOMER_KEY),
    "risk_profiles": PiiTable("risk_id", person_columns=CUSTOMER_KEY),
}


def get_erasure_subjects(audit_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer with a non-denied erasure request, their lowest ``request_id`` and person key, if known."""
    person_keys = customers.withColumns(person_key("email", "kyc_id")).select(
        "customer_id", *PERSON_KEY
    )
    return (
        audit_log.filter(is_erasure_request() & (col("status") != "denied"))
        .groupBy(col("subject_id").alias("customer_id"))
        .agg(F.min("request_id").alias("request_id"))
        .join(person_keys, "customer_id", "left")
    )


def mark_for_erasure(
    df: DataFrame, table_spec: PiiTable, subjects: DataFrame
) -> DataFrame:
    """Add ``erased_for``: the id of a matching erasure request, or null if there is none."""
    marked_df, lookups = df, {}
    if table_spec.has_customer_id:
        lookups["_by_id"] = ["customer_id"]
    if table_spec.person_columns:
        lookups["_by_key"] = PERSON_KEY
        marked_df = df.withColumns(person_key(*table_spec.person_columns))
    for request_column, join_keys in lookups.items():
        marked_df = splittable_join(
            marked_df,
            subjects.groupBy(*join_keys).agg(F.min("request_id").alias(request_column)),
            join_keys,
            "left",
        )
    return marked_df.select(*df.columns, coalesce(*lookups).alias("erased_for"))


def drop_erased_rows(marked_df: DataFrame) -> DataFrame:
    return marked_df.filter(col("erased_for").isNull()).drop("erased_for")


def deletion_log(
    marked_tables: Mapping[str, DataFrame], erased_at: datetime
) -> DataFrame:
    """Build one log entry per erased row with its row id and request id, but none of its other data."""
    entries = {
        name: df.filter(col("erased_for").isNotNull()).select(
            col(PII_TABLES[name].row_id).cast("string").alias("row_id"),
            col("erased_for").alias("request_id"),
        )
        for name, df in marked_tables.items()
    }
    return union_with_label(entries, "table_name").withColumn(
        "erased_at", lit(erased_at)
    )


def summarize_erasure(
    tables_before: Mapping[str, DataFrame], tables_after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count original, erased and retained rows per table. Counting stored Parquet tables reads only their footers."""
    counts_by_stage = {
        stage: union_with_label(
            {name: df.groupBy().count() for name, df in tables.items()}, "table_name"
        )
        for stage, tables in (("before", tables_before), ("after", tables_after))
    }
    rows_before, rows_kept = (
        F.max(when(col("stage") == stage, col("count"))) for stage in counts_by_stage
    )
    return (
        union_with_label(counts_by_stage, "stage")
        .groupBy("table_name")
        .agg(rows_before, rows_before - rows_kept, rows_kept)
        .toDF("table_name", "rows_before", "rows_erased", "rows_kept")
    )
