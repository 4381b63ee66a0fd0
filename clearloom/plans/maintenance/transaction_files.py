"""Compaction and schema evolution for the transaction table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from clearloom.functions.payloads import STRICT_JSON
from clearloom.functions.times import utc_day
from clearloom.operators.shapes import conform_to_schema
from clearloom.plans.maintenance import layout
from clearloom.sources.schemas import TRANSACTION_COLUMNS
from clearloom.sources.topics import TRANSACTIONS, decode
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import BY_BOOKING_DAY, PartitionLayout

# Legacy producers send the category code as mcc; newer producers add fraud_risk_score.
LEGACY_COLUMN_NAMES = {"merchant_category_code": "mcc"}
_SCHEMA_EVOLUTION_FIELDS = "mcc string, fraud_risk_score double"
_SOURCE_COLUMNS = ("origin", "partition_id", "source_position")


def compact_by_day(
    source_df: DataFrame, path: str, new_layout: PartitionLayout = BY_BOOKING_DAY
) -> DataFrame:
    """Compact the table to ``path`` and report output totals and before/after file counts per booking day."""
    day = utc_day("booking_timestamp").alias("booking_day")
    compacted = layout.compact(source_df, path, new_layout)
    daily_totals = compacted.groupBy(day).agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("record_count"),
        F.sum("amount").alias("amount_total"),
    )
    files_before, files_after = (
        df.groupBy(day).agg(count_distinct("_metadata.file_path").alias(name))
        for df, name in ((source_df, "files_before"), (compacted, "files_after"))
    )
    return daily_totals.join(files_before, "booking_day").join(
        files_after, "booking_day"
    )


def evolve(
    raw_transactions: DataFrame, messages: DataFrame, table: VersionedTable
) -> DataFrame:
    """Write existing and newly published transactions to one table, adding ``fraud_risk_score`` to its schema.

    Existing rows are written once without the new column and never rewritten; the file schemas are merged
    on read. A rerun appends only the messages that are not already in the table.
    """
    existing = raw_transactions.select(
        lit("table").alias("origin"),
        lit(-1).cast("bigint").alias("partition_id"),
        col("record_id").alias("source_position"),
        *TRANSACTION_COLUMNS,
    )
    extra_fields = inline(
        array(from_json("payload", _SCHEMA_EVOLUTION_FIELDS, STRICT_JSON))
    )
    valid_messages = (
        decode(messages, TRANSACTIONS)
        .filter(col("reason").isNull())
        .select("*", extra_fields)
    )
    schema = StructType(
        [*existing.schema, StructField("fraud_risk_score", DoubleType())]
    )
    incoming = conform_to_schema(
        valid_messages,
        schema,
        LEGACY_COLUMN_NAMES | {"source_position": "message_offset"},
        {"origin": "topic"},
    )
    if table.versions():
        incoming = incoming.join(
            table.read(schema).filter(col("origin") == "topic"),
            list(_SOURCE_COLUMNS),
            "left_anti",
        )
    else:
        table.replace(existing.distinct())
    table.append(incoming)
    return table.read(schema)
