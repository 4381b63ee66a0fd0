"""Table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from clearloom.operators.shapes import union_with_label
from clearloom.plans.maintenance import layout, relational, transaction_files
from clearloom.sources.tables import read_folder, read_table
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import (
    BY_BOOKING_DAY,
    Grain,
    PartitionLayout,
    open_warehouse,
)
from clearloom.sources.workspace import new_work_path


def evolve_transaction_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store transactions of old and new producers in ``<target>/transactions`` and read them under one schema."""
    table = VersionedTable(
        spark, f"{target or new_work_path(spark, 'evolve')}/transactions"
    )
    messages = read_table(spark, data_dir, "topic_messages")
    evolved = transaction_files.evolve(
        read_table(spark, data_dir, "raw_transactions"), messages, table
    )
    return evolved.select(
        "origin",
        "partition_id",
        "source_position",
        "transaction_id",
        "amount",
        "merchant_category_code",
        "fraud_risk_score",
    )


def load_csv_exports(
    spark: SparkSession,
    export_dir: str,
    target: str | None = None,
    namespace_prefix: str = "",
    crlf: bool = False,
) -> DataFrame:
    """Load the six relational tables from folders of CSV files and return their row counts."""
    tables = relational.load(
        export_dir,
        open_warehouse(spark, target, namespace_prefix),
        "\r\n" if crlf else "\n",
    )
    return union_with_label(
        {name: df.groupBy().count().toDF("row_count") for name, df in tables.items()},
        "table_name",
    )


def inspect_table_files(
    spark: SparkSession, table_dir: str, partition_column: str = "booking_day"
) -> DataFrame:
    """Report row, file and byte counts per partition of a Parquet table, flagging skew and fragmentation."""
    return layout.get_partition_stats(read_folder(spark, table_dir), [partition_column])


def compact_transaction_files(
    spark: SparkSession, table_dir: str, target: str | None = None, grain: Grain = "day"
) -> DataFrame:
    """Rewrite a stored transaction table to ``<target>/transactions`` in few large files per booking period."""
    new_layout = PartitionLayout(
        BY_BOOKING_DAY.time, {f"booking_{grain}": grain}, BY_BOOKING_DAY.sort_by
    )
    path = f"{target or new_work_path(spark, 'compacted')}/transactions"
    return transaction_files.compact_by_day(
        read_folder(spark, table_dir), path, new_layout
    )
