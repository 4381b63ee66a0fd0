"""Batch and streaming readers for input tables.

``data_dir`` is a directory containing each table as ``<name>.parquet`` (a file or a directory). It can also
be the ``target`` of an ingest, load, retention or erasure job, which allows jobs to be chained. A directory
with multiple copies of a table is rejected, since any copy could be missing rows or contain erased ones.
To read from the Spark catalog, use ``catalog://`` followed by an optional namespace prefix.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from clearloom.operators.shapes import conform_to_schema, merge_columns
from clearloom.sources import paths
from clearloom.sources.schemas import CATALOG_TABLES, PUBLICATION_ORDER, SCHEMAS
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import BY_BOOKING_DAY, BY_EVALUATION_DAY, BY_TICK_HOUR

CATALOG_SCHEME = "catalog://"

# Limit the files per micro-batch so that a failure does not reprocess the entire backlog.
FILES_PER_BATCH = 10_000

# Ingest partition layouts of the tables that can safely be filtered by event time before deduplication.
# Transactions cannot: if a correction backdates a booking, the filter could drop it and expose the stale version.
_TIME_SERIES_LAYOUTS = {"fraud_scores": BY_EVALUATION_DAY, "fx_rates": BY_TICK_HOUR}
# Transaction columns preserved, when present, for version ordering and partition pruning.
_TRANSACTION_EXTRA_COLUMNS = (*PUBLICATION_ORDER, *BY_BOOKING_DAY.partitions)


def read_table(
    spark: SparkSession, data_dir: str, name: str, since: datetime | None = None
) -> DataFrame:
    """Read an input table.

    Args:
        since: earliest event time to include (fraud scores and FX rates only). Earlier date partitions are pruned.
    """
    if since and name not in _TIME_SERIES_LAYOUTS:
        raise ValueError(f"{name} cannot be cut off by event time")
    if data_dir.startswith(CATALOG_SCHEME):
        parts = map(spark.read.table, _get_catalog_names(data_dir, name))
    else:
        parts = (
            spark.read.schema(schema).parquet(path)
            for path, schema in _locate_table_parts(spark, data_dir, name)
        )
    filtered_parts = (
        _TIME_SERIES_LAYOUTS[name].since(part, since) if since else part
        for part in parts
    )
    return _conform_to_input_schema(
        name,
        filtered_parts,
        _TRANSACTION_EXTRA_COLUMNS if name == "raw_transactions" else (),
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, data_dir, name) for name in names)


def read_named_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``, returning only the current snapshot if it is versioned."""
    table = VersionedTable(spark, path)
    return table.read() if table.versions() else spark.read.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new rows from the same table that ``read_table`` reads."""
    # Without a long maxFileAge, a backfilled file over a week older than the newest would be skipped.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch or FILES_PER_BATCH
    )
    if data_dir.startswith(CATALOG_SCHEME):
        return _conform_to_input_schema(
            name, map(reader.table, _get_catalog_names(data_dir, name))
        )

    def to_stream_path(path: str) -> str:
        """Convert a single-file path to a glob, since the file stream source rejects plain file paths."""
        parent_dir, _, file_name = path.rpartition("/")
        return f"{parent_dir}/{{{file_name}}}" if paths.is_file(spark, path) else path

    parts = _locate_table_parts(spark, data_dir, name)
    return _conform_to_input_schema(
        name,
        (reader.schema(schema).parquet(to_stream_path(path)) for path, schema in parts),
    )


def require_distinct_target(spark: SparkSession, data_dir: str, target: str) -> None:
    """Raise if ``target`` is the input directory, which would leave two copies of each rewritten table there."""
    if not data_dir.startswith(CATALOG_SCHEME) and paths.qualify_path(
        spark, data_dir
    ) == paths.qualify_path(spark, target):
        raise ValueError(f"{target} holds the job's own input; give another target")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame of configuration or summary rows with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pyarrow.table(column_values), struct_type)


def _locate_table_parts(
    spark: SparkSession, data_dir: str, name: str
) -> list[tuple[str, StructType]]:
    """Find a table's only copy (source, rewritten or ingested) and return the path and schema of each part."""
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    source_path = f"{data_dir}/{name}.parquet"
    rewritten_dir = f"{data_dir}/{name}"
    ingested_dirs = [
        f"{data_dir}/{table.replace('.', '/')}" for table in CATALOG_TABLES[name]
    ]
    copies = (
        [[rewritten_dir]] if VersionedTable(spark, rewritten_dir).versions() else []
    )
    copies += [
        part_paths
        for part_paths in ([source_path], ingested_dirs)
        if paths.exists(spark, part_paths[0])
    ]
    if not copies:
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    if len(copies) > 1:
        raise ValueError(
            f"there are several copies of {name}: {', '.join(part_paths[0] for part_paths in copies)}"
        )

    def resolve_part(part_dir: str) -> tuple[str, StructType]:
        table = VersionedTable(spark, part_dir)
        path = (
            table.folder(versions[-1]) if (versions := table.versions()) else part_dir
        )
        input_files = spark.read.schema(declared_schema).parquet(path).inputFiles()
        return path, spark.read.parquet(path).schema if input_files else declared_schema

    return (
        [(source_path, declared_schema)]
        if copies == [[source_path]]
        else [resolve_part(part_dir) for part_dir in copies[0]]
    )


def _get_catalog_names(data_dir: str, name: str) -> list[str]:
    return [
        data_dir.removeprefix(CATALOG_SCHEME) + table for table in CATALOG_TABLES[name]
    ]


def _conform_to_input_schema(
    name: str, parts: Iterable[DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform upstream job output to the input schema. Topics carry no deletes, and each commit is one batch."""
    df = merge_columns(parts, ["record_id"])
    if name == "raw_transactions" and "batch_id" not in df.columns:
        df = df.withColumn("batch_id", unix_millis("ingest_timestamp"))
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    if df.schema == declared_schema:
        return df
    target_schema = StructType(
        [
            *declared_schema,
            *(field for field in df.schema if field.name in extra_columns),
        ]
    )
    return conform_to_schema(df, target_schema, defaults={"is_deleted": False})
