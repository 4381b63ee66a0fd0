"""Catalog tables, named ``namespace.table`` and stored under one root folder."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, trunc, year

from clearloom.functions.times import Instant, to_utc_ntz, utc_day
from clearloom.sources import paths
from clearloom.sources.versioned import VersionedTable, publish
from clearloom.sources.workspace import new_work_path

Grain = Literal["year", "month", "day", "hour"]

_GRAINS: dict[Grain, Callable[[Instant], Column]] = {
    "year": lambda time: year(utc_day(time)),
    "month": lambda time: trunc(utc_day(time), "month"),
    "day": utc_day,
    "hour": lambda time: hour(to_utc_ntz(time)),
}


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme, with partition columns derived from a single ``time`` column.

    High-cardinality keys, such as account ids, belong in ``sort_by``. Row-group statistics then let a
    lookup skip most of a file, without needing a partition per value.
    """

    time: str
    partitions: Mapping[str, Grain]
    sort_by: Sequence[str] = ()

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: _GRAINS[grain](self.time) for name, grain in self.partitions.items()}
        )

    def covers(
        self, df: DataFrame, start: datetime, end: datetime | None = None
    ) -> Column:
        """Build a predicate for the time range ``[start, end)`` that enables partition pruning.

        Spark cannot infer that partition columns derive from the time column, so the bounds are also applied
        to those present in ``df``. Hour partitions are excluded because the hour resets every day.
        """
        in_range = (col(self.time) >= start) & (
            col(self.time) < end if end else lit(True)
        )
        for name, grain in self.partitions.items():
            if grain != "hour" and name in df.columns:
                in_range &= col(name) >= _GRAINS[grain](start)
                in_range &= col(name) <= _GRAINS[grain](end) if end else lit(True)
        return in_range

    def since(self, df: DataFrame, start: datetime) -> DataFrame:
        return df.filter(self.covers(df, start))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing, coalescing small partitions into one file and splitting large ones across tasks."""
        rebalanced = self.with_partition_columns(rows).hint(
            "rebalance", *map(col, self.partitions)
        )
        if rows.isStreaming or not self.sort_by:
            return rebalanced
        return rebalanced.sortWithinPartitions(*self.partitions, *self.sort_by)

    def publish(self, rows: DataFrame, target: str, name: str) -> DataFrame:
        """Overwrite ``<target>/<name>`` with ``rows`` using this layout, and read the result back."""
        return publish(self.arrange(rows), target, name, list(self.partitions))


BY_BOOKING_DAY = PartitionLayout(
    "booking_timestamp", {"booking_day": "day"}, sort_by=("account_id",)
)
BY_EVALUATION_DAY = PartitionLayout("evaluated_at", {"evaluated_day": "day"})
BY_UPDATE_DAY = PartitionLayout("last_updated", {"updated_day": "day"})
BY_TICK_HOUR = PartitionLayout("tick_time", {"tick_day": "day", "tick_hour": "hour"})
LAKE_LAYOUTS = {
    "raw_transactions": BY_BOOKING_DAY,
    "fraud_scores": BY_EVALUATION_DAY,
    "account_updates": BY_UPDATE_DAY,
    "fx_rates": PartitionLayout(
        "tick_time", {"tick_day": "day"}, sort_by=("tick_time",)
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Manages catalog tables, creating namespaces and tables on first use.

    Attributes:
        table_format: any Spark table provider on the classpath, such as parquet, orc or iceberg.
        namespace_prefix: isolates warehouses that share a catalog, for example ``staging_``.
    """

    spark: SparkSession
    root: str
    table_format: str = "parquet"
    namespace_prefix: str = ""

    def catalog_name(self, table: str) -> str:
        name = self.namespace_prefix + table
        if not re.fullmatch(r"\w+(\.\w+)+", name):
            raise ValueError(f"{name!r} is not of the form namespace.table")
        return name

    def location(self, table: str) -> str:
        """Return the table's absolute path; the catalog would resolve a relative one against the namespace location."""
        return paths.qualify_path(self.spark, f"{self.root}/{table.replace('.', '/')}")

    def claim(self, table: str) -> None:
        """Create the table's namespace and verify that the table is not already registered at another location."""
        name = self.catalog_name(table)
        location = self.location(table)
        namespace = name.rpartition(".")[0]
        namespace_dir = location.rpartition("/")[0]
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :folder",
            {"folder": namespace_dir},
        )
        if self.exists(table):
            location_row = (
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                .filter("col_name = 'Location'")
                .first()
            )
            if location_row and not f"{unquote(location_row.data_type)}/".startswith(
                f"{location}/"
            ):
                raise ValueError(
                    f"{name} is already stored at {location_row.data_type}; use another namespace prefix"
                )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def read(self, table: str) -> DataFrame:
        name = self.catalog_name(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def append(self, table: str, rows: DataFrame, layout: PartitionLayout) -> None:
        self.claim(table)
        layout.arrange(rows).write.saveAsTable(
            self.catalog_name(table),
            self.table_format,
            "append",
            list(layout.partitions),
            path=self.location(table),
        )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write ``rows`` as a new table version, then point the catalog table at it."""
        storage = VersionedTable(self.spark, self.location(table))
        storage.replace(rows)
        name = self.catalog_name(table)
        version_dir = storage.folder(storage.versions()[-1])
        self.claim(table)
        if self.exists(table):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :folder", {"folder": version_dir}
            )
        else:
            self.spark.catalog.createTable(name, version_dir, "parquet", rows.schema)

    def replace_view(self, table: str, query: str) -> None:
        self.claim(table)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(table)} AS {query}")


def open_warehouse(
    spark: SparkSession,
    root: str | None,
    namespace_prefix: str = "",
    table_format: str = "parquet",
) -> Warehouse:
    """Open the warehouse at ``root``, or if None, a new one in the shared work directory with unique namespaces."""
    if root is None:
        root = new_work_path(spark, "trial")
        namespace_prefix = f"{namespace_prefix}{root.rpartition('/')[2]}_"
    return Warehouse(spark, root, table_format, namespace_prefix)
