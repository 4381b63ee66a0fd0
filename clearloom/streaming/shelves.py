"""File-backed event history for streaming jobs that must handle arbitrarily late events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from clearloom.operators.joins import splittable_join
from clearloom.sources import paths


@dataclass(frozen=True)
class EventBuckets:
    """Partitioning scheme that lets a micro-batch read only the buckets that may contain related events.

    Attributes:
        number: expression for an event's bucket ID, such as its hour or a hash bucket. It must not produce
            a separate bucket per key.
        keys: join keys that identify related events.
        reach: number of adjacent buckets, in each direction, that may contain related events.
    """

    number: Column
    keys: Sequence[str]
    reach: int = 0

    def file_and_recall(self, batch_df: DataFrame, root: str) -> DataFrame:
        """Append a batch to the history and return it with all related earlier events. ``is_new`` flags batch rows.

        A retried batch is written twice, which is safe because the returned events are deduplicated.
        """
        spark = batch_df.sparkSession
        bucketed_df = batch_df.withColumn("shelf", self.number)
        sorted_df = bucketed_df.hint("rebalance", col("shelf")).sortWithinPartitions(
            "shelf", *self.keys
        )
        buckets = [
            bucket for (bucket,) in bucketed_df.select("shelf").distinct().collect()
        ]
        bucket_paths = {
            f"{root}/shelf={bucket + offset}"
            for bucket in buckets
            for offset in range(-self.reach, self.reach + 1)
        }

        events_df = batch_df.withColumn("is_new", lit(True))
        if existing_paths := sorted(
            path for path in bucket_paths if paths.exists(spark, path)
        ):
            history_df = spark.read.schema(batch_df.schema).parquet(*existing_paths)
            related_df = splittable_join(
                history_df,
                batch_df.select(*self.keys).distinct(),
                self.keys,
                "left_semi",
            )
            events_df = events_df.unionByName(
                related_df.withColumn("is_new", lit(False))
            )
        sorted_df.write.parquet(root, "append", "shelf")
        return events_df.groupBy(*batch_df.columns).agg(
            bool_or("is_new").alias("is_new")
        )
