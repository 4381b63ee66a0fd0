"""Upserts on plain Parquet, which does not support ``MERGE``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from clearloom.operators.joins import is_broadcastable
from clearloom.operators.shapes import conform_to_schema
from clearloom.operators.versions import earliest, latest
from clearloom.sources.versioned import PINNED, Version, VersionedTable

# Maximum on-disk size of changes whose keys are broadcast, in bytes and as a fraction of the base (oldest) version.
_FEW_CHANGES_BYTES = 64 * 2**20
_FEW_CHANGES_SHARE = 0.05


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key that supports batch upserts. Keys must not be null.

    For each key, the last row by ``order`` across all batches is kept, or the first if ``keep_first`` is set.
    The result is therefore independent of how changes are batched, and merges are idempotent.
    """

    storage: VersionedTable
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    keep_first: bool = False

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already has a version. ``df`` must have one row per key."""
        if not self.storage.versions():
            self.storage.append(conform_to_schema(df, self.schema), PINNED)

    def starting_rows(self) -> DataFrame:
        return self.storage.read(self.schema, self.storage.pinned_versions())

    def merge(self, changes: DataFrame) -> None:
        """Append a batch of changes, then compact it with the most recent versions of similar size.

        Each version is thus at least twice the size of the next, so a read opens O(log n) versions and each row
        is rewritten O(log n) times. This avoids a full table rewrite on every batch.
        """
        self.storage.append(self._for_writing(changes.select(*self.schema.names)))
        *older_versions, latest_version = self.storage.versions()
        to_compact = [latest_version]
        total_size = self.storage.size_in_bytes(latest_version)
        while (
            older_versions
            and (next_size := self.storage.size_in_bytes(older_versions[-1]))
            <= 2 * total_size
        ):
            to_compact.insert(0, older_versions.pop())
            total_size += next_size
        if len(to_compact) > 1:
            self.storage.replace(
                self._for_writing(self.storage.read(self.schema, to_compact)),
                to_compact[0].since,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key. Unchanged rows are not shuffled when the change set is small."""
        versions = self.storage.versions()
        if not versions:
            return self.storage.spark.sql(self.as_sql())
        base_version, *deltas = versions
        base_df = self.storage.read(self.schema, [base_version])
        if not deltas:
            return base_df
        changes = self.storage.read(self.schema, deltas)
        max_bytes = min(
            _FEW_CHANGES_BYTES,
            _FEW_CHANGES_SHARE * self.storage.size_in_bytes(base_version),
        )
        if sum(
            map(self.storage.size_in_bytes, deltas)
        ) > max_bytes or not is_broadcastable(changes.select(*self.keys)):
            return self._winners(base_df.union(changes))
        matched, unmatched = (
            base_df.join(broadcast(changes.select(*self.keys)), list(self.keys), how)
            for how in ("left_semi", "left_anti")
        )
        return self._winners(changes.unionByName(matched)).unionByName(unmatched)

    def read_with_actions(self, is_change: Column) -> DataFrame:
        """Read the table with a ``merge_action`` (kept, updated or inserted) relative to the initial snapshot.

        ``is_change`` distinguishes upserted rows from initial rows and must never be null. Only upserted rows
        are joined to the initial keys, so most of the table bypasses the join.
        """
        df = self.read()
        initial_keys = self.starting_rows().select(
            *self.keys, lit("updated").alias("merge_action")
        )
        changed = (
            df.filter(is_change)
            .join(initial_keys, list(self.keys), "left")
            .fillna({"merge_action": "inserted"})
        )
        return (
            df.filter(~is_change)
            .withColumn("merge_action", lit("kept"))
            .unionByName(changed)
        )

    def as_sql(self) -> str:
        """Build a SQL query for the current snapshot, suitable for defining a catalog view.

        Only keys changed since the base version are ranked, so predicate pushdown still applies to all other rows.
        """
        directories = [
            self.storage.folder(version)
            for version in self.storage.versions()
            if self._has_files(version)
        ]
        if not directories:
            null_columns = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        columns = ", ".join(self.schema.names)
        base_query, *delta_queries = (
            f"SELECT {columns} FROM parquet.`{directory}`" for directory in directories
        )
        if not delta_queries:
            return base_query
        changes = " UNION ALL ".join(delta_queries)
        keys = ", ".join(self.keys)
        matched, unmatched = (
            f"SELECT {columns} FROM ({base_query}) {how} JOIN ({changes}) USING ({keys})"
            for how in ("SEMI", "ANTI")
        )
        order_by = ", ".join(
            f"{name} {'ASC' if self.keep_first else 'DESC'}" for name in self.order
        )
        row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
        ranked = (
            f"SELECT *, {row_number} AS _place FROM ({changes} UNION ALL {matched})"
        )
        return (
            f"{unmatched} UNION ALL SELECT {columns} FROM ({ranked}) WHERE _place = 1"
        )

    def _has_files(self, version: Version) -> bool:
        """Check for data files. An empty partitioned write produces none, so a view cannot infer its schema."""
        return not self.storage.partition_by or bool(
            self.storage.read(self.schema, [version]).inputFiles()
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return (earliest if self.keep_first else latest)(df, self.keys, self.order)

    def _for_writing(self, df: DataFrame) -> DataFrame:
        deduplicated = self._winners(df)
        partition_by = self.storage.partition_by
        return (
            deduplicated.hint("rebalance", *map(col, partition_by))
            if partition_by
            else deduplicated
        )
