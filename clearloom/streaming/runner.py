"""Shared streaming job infrastructure: sources, sinks, checkpoints and query lifecycle."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from clearloom.clock import MINUTE
from clearloom.operators.shapes import empty_dataframe
from clearloom.sources import paths
from clearloom.sources.keyed import UpsertTable
from clearloom.sources.tables import stream_table
from clearloom.sources.topics import Topic, stream_messages
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import PartitionLayout, open_warehouse
from clearloom.sources.workspace import materialize
from clearloom.streaming.lateness import with_watermark
from clearloom.streaming.shelves import EventBuckets

log = logging.getLogger(__name__)

_POLL_SECONDS = 1
_STAGING_BATCHES_PER_COMMIT = 5


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        target: root directory of the output tables. Defaults to a new directory in the shared workspace.
        checkpoint: checkpoint root directory. Defaults to ``<target>/_checkpoints``. A job restarted with
            the same target and checkpoint resumes without data loss or duplicates.
        keep_running: run at the job's trigger interval until stopped, instead of exiting once caught up.
        batch_limit: maximum number of files, or Kafka offsets, per micro-batch.
        state_horizon: watermark delay for price bars and throughput windows. Older state is evicted and late
            events are dropped. If unset, no event is considered late. No other job keeps streaming state.
        table_format: data source format for append-only tables.
        namespace_prefix: prefix added to every catalog namespace.
    """

    target: str | None = None
    checkpoint: str | None = None
    keep_running: bool = False
    batch_limit: int | None = None
    state_horizon: timedelta | None = None
    table_format: str = "parquet"
    namespace_prefix: str = ""

    def __post_init__(self) -> None:
        if self.checkpoint and not self.target:
            raise ValueError("a checkpoint needs the target whose progress it records")


DEFAULT_STREAM_OPTIONS = StreamOptions()


class StreamJob:
    """One or more streaming queries that are started and stopped as a unit."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        options: StreamOptions,
        commit_interval: timedelta = MINUTE,
    ) -> None:
        self.warehouse = open_warehouse(
            spark, options.target, options.namespace_prefix, options.table_format
        )
        self._spark = spark
        self._name = name
        self._source = source
        self._options = options
        self._commit_every = commit_interval
        self._stagers: list[Callable[[], StreamingQuery]] = []
        self._starters: list[Callable[[], StreamingQuery]] = []

    def messages(self, topic: Topic | None = None) -> DataFrame:
        return stream_messages(
            self._spark, self._source, topic, self._options.batch_limit
        )

    def rows_of(self, table: str) -> DataFrame:
        return stream_table(self._spark, self._source, table, self._options.batch_limit)

    def within_horizon(
        self, df: DataFrame, event_time: str, period: timedelta = timedelta()
    ) -> DataFrame:
        """Apply the configured watermark, if any. If ``event_time`` starts a ``period``, measure from its end."""
        delay = self._options.state_horizon
        if delay is None:
            return df
        log.info(
            "Streaming job %s drops events whose %s trails the newest by %s",
            self._name,
            event_time,
            delay,
        )
        return with_watermark(df, event_time, delay + period)

    def storage(self, table: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self._spark, self.warehouse.location(table), partition_by)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write a stream to ``<target>/_staged`` and read it back, so it is computed once for all its sinks.

        All downstream tables see the same messages, and each resumes from the staged files after a crash.
        """
        location = f"{self.warehouse.root}/_staged/{self._name}/{label}"
        self._require_own_checkpoint(location, label)
        paths.make_folder(self._spark, f"{location}/_spark_metadata")
        writer = self._writer(
            df, label, self._commit_every / _STAGING_BATCHES_PER_COMMIT
        )
        self._stagers.append(lambda: writer.start(location, "parquet"))
        return (
            self._spark.readStream.option("maxFileAge", "36500d")
            .schema(df.schema)
            .parquet(location)
        )

    def append(
        self, df: DataFrame, table: str, layout: PartitionLayout | None = None
    ) -> None:
        """Append to a catalog table, creating it if needed. The sink's commit log makes this exactly-once."""
        self.warehouse.claim(table)
        location = self.warehouse.location(table)
        self._require_own_checkpoint(location, table)
        writer = self._writer(layout.arrange(df) if layout else df, table)
        writer = writer.format(self.warehouse.table_format).option("path", location)
        if layout:
            writer = writer.partitionBy(*layout.partitions)
        self._starters.append(
            lambda: writer.toTable(self.warehouse.catalog_name(table))
        )

    def merge(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        keep_first: bool = False,
        layout: PartitionLayout | None = None,
        starting_rows: DataFrame | None = None,
    ) -> UpsertTable:
        """Upsert each micro-batch, or each update of an aggregate, into a table with one row per key.

        The table is exposed as a catalog view, which is replaced after every merge.
        """
        df = layout.with_partition_columns(df) if layout else df
        storage = self.storage(table, list(layout.partitions) if layout else ())
        upsert_table = UpsertTable(storage, df.schema, keys, order_by, keep_first)

        def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
            upsert_table.merge(batch_df)
            self.warehouse.replace_view(table, upsert_table.as_sql())

        paths.make_folder(self._spark, storage.path)
        if starting_rows is not None:
            upsert_table.start_from(starting_rows)
        self.warehouse.replace_view(table, upsert_table.as_sql())
        self._starters.append(
            self._writer(df, table).outputMode("update").foreachBatch(merge_batch).start
        )
        return upsert_table

    def revise(
        self,
        events_df: DataFrame,
        buckets: EventBuckets,
        transform: Callable[[DataFrame], DataFrame],
        table: str,
        keys: Sequence[str],
        after_merge: Callable[[UpsertTable], None] | None = None,
    ) -> UpsertTable:
        """Maintain a table incrementally by recomputing and upserting the rows affected by each micro-batch.

        ``transform`` receives the batch and its related earlier events from ``buckets``. No streaming state
        is kept, so late events are never dropped.
        """
        schema = transform(
            empty_dataframe(self._spark, events_df.schema).withColumn(
                "is_new", lit(True)
            )
        ).schema
        upsert_table = UpsertTable(
            self.storage(table), schema.add("revision", "long"), keys, ["revision"]
        )

        def recompute_batch(batch_df: DataFrame, _batch_id: int) -> None:
            related_df = buckets.file_and_recall(
                materialize(batch_df), self.warehouse.location(f"{table}_events")
            )
            revision = max(
                (version.number for version in upsert_table.storage.versions()),
                default=0,
            )
            upsert_table.merge(
                transform(related_df).withColumn("revision", lit(revision).cast("long"))
            )
            self.warehouse.replace_view(table, upsert_table.as_sql())
            if after_merge:
                after_merge(upsert_table)

        self.warehouse.replace_view(table, upsert_table.as_sql())
        self._starters.append(
            self._writer(events_df, table).foreachBatch(recompute_batch).start
        )
        return upsert_table

    def for_each_batch(
        self, df: DataFrame, label: str, handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and a unique idempotency key that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self._spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        self._starters.append(self._writer(df, label).foreachBatch(process_batch).start)

    def run(self) -> None:
        """Run until all queries terminate. If one fails, log the error, stop the others and re-raise."""
        queries: list[StreamingQuery] = []
        try:
            sequential_phases = self._stagers, self._starters
            for phase in (
                [self._stagers + self._starters]
                if self._options.keep_running
                else sequential_phases
            ):
                for start_query in phase:
                    queries.append(start_query())
                running = list(queries)
                while running:
                    running = [
                        query
                        for query in running
                        if not query.awaitTermination(_POLL_SECONDS)
                    ]
        except Exception:
            log.exception("Streaming job %s failed", self._name)
            raise
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()
        log.info(
            "Streaming job %s ended; its tables are under %s",
            self._name,
            self.warehouse.root,
        )

    def _require_own_checkpoint(self, location: str, label: str) -> None:
        """Raise if the sink already has commits but the query's checkpoint does not exist.

        A file sink would treat a new checkpoint's batch IDs as replays and silently skip them.
        """
        checkpoint_exists = paths.exists(self._spark, self._checkpoint(label))
        if (
            paths.list_child_names(self._spark, f"{location}/_spark_metadata")
            and not checkpoint_exists
        ):
            raise ValueError(
                f"{location} was written with another checkpoint than {self._checkpoint(label)}"
            )

    def _checkpoint(self, label: str) -> str:
        root = self._options.checkpoint or f"{self.warehouse.root}/_checkpoints"
        return f"{root}/{self._name}/{label}"

    def _writer(
        self, df: DataFrame, label: str, interval: timedelta | None = None
    ) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self._checkpoint(label))
        if self._options.keep_running:
            return writer.trigger(
                processingTime=f"{(interval or self._commit_every).total_seconds()} seconds"
            )
        return writer.trigger(availableNow=True)
