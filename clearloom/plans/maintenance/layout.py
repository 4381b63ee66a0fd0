"""File statistics and compaction. Input DataFrames must be file scans that expose the ``_metadata`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import PartitionLayout
from clearloom.sources.workspace import materialize

FRAGMENTATION_FILE_THRESHOLD = 20
SKEW_SHARE_THRESHOLD = 0.5

# Output files are 1-2x this size, minus compression gains from sorting, which keeps them between 128 MB and 1 GB.
TARGET_FILE_BYTES = 384 * 2**20


def get_file_stats(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Return the row count and total file size for each combination of partition and data file."""
    return df.groupBy(
        *partition_columns, "_metadata.file_path", "_metadata.file_size"
    ).agg(count("*").alias("rows"))


def get_partition_stats(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Return row, file and byte counts per partition without reading any data columns."""
    row_count = F.sum("rows")
    file_count = count("*")
    total_rows = df.groupBy().count().scalar()
    return (
        get_file_stats(df, partition_columns)
        .groupBy(*partition_columns)
        .agg(
            row_count.alias("row_count"),
            file_count.alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
        .withColumn("row_share", col("row_count") / total_rows)
        .select(
            *partition_columns,
            "row_count",
            "row_share",
            (col("row_share") > SKEW_SHARE_THRESHOLD).alias("is_skewed"),
            "file_count",
            "total_bytes",
            (col("file_count") > FRAGMENTATION_FILE_THRESHOLD).alias("is_fragmented"),
        )
    )


def compact(
    df: DataFrame,
    path: str,
    layout: PartitionLayout,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table into a few large files as a new version at ``path``, and read it back.

    Each partition of ``layout`` gets one file per full ``target_file_bytes`` of input, and at least one. Rows are
    assigned to files by hashing their source file path and row index, so skewed partitions and duplicate rows
    are distributed evenly and task retries are deterministic. The source files are not modified.
    """
    partition_columns = list(layout.partitions)
    source_df = layout.with_partition_columns(df.select("*", "_metadata"))
    file_fraction = col("rows") / F.sum("rows").over(Window.partitionBy("file_path"))
    compaction_plan = materialize(
        get_file_stats(source_df, partition_columns)
        .withColumn("bytes", col("file_size") * file_fraction)
        .groupBy(struct(*partition_columns).alias("_partition"))
        .agg(F.sum("bytes").alias("_bytes"))
        .withColumn(
            "_files", greatest(floor(col("_bytes") / target_file_bytes), lit(1))
        )
    )
    total_bytes = compaction_plan.agg(F.sum("_bytes")).first()[0] or 0
    num_tasks = max(
        int(total_bytes // target_file_bytes) + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    file_index = pmod(xxhash64("_metadata.file_path", "_metadata.row_index"), "_files")
    task_id = pmod(F.hash("_partition") + file_index, lit(num_tasks)).cast("int")
    repartitioned = (
        source_df.withColumn("_partition", struct(*partition_columns))
        .join(compaction_plan, "_partition")
        .select(*source_df.drop("_metadata").columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
        .sortWithinPartitions(*partition_columns, *layout.sort_by)
    )
    return VersionedTable(df.sparkSession, path, partition_columns).replace(
        repartitioned
    )
