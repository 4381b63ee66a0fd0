"""Readers for the tables written by the ingest and merge jobs, used by downstream reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearloom.operators.shapes import empty_dataframe
from clearloom.parallel import run_in_parallel
from clearloom.sources import paths, topics
from clearloom.sources.keyed import UpsertTable
from clearloom.sources.schemas import PUBLICATION_ORDER, SCHEMAS
from clearloom.sources.tables import CATALOG_SCHEME
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import BY_BOOKING_DAY, PartitionLayout, open_warehouse
from clearloom.streaming.ingest import feeds
from clearloom.streaming.ingest import jobs as ingest
from clearloom.streaming.merges.jobs import merge_transactions
from clearloom.streaming.runner import StreamOptions


@dataclass(frozen=True)
class LandedTable:
    """A table and the job that populates it, by appending to ``destination`` if set or upserting on transaction id."""

    name: str
    job: Callable[[SparkSession, str, StreamOptions], DataFrame]
    topic: topics.Topic
    layout: PartitionLayout | None = None
    destination: feeds.Destination | None = None

    @property
    def folder(self) -> str:
        return self.name.replace(".", "/")

    def read(self, spark: SparkSession, lake: str) -> DataFrame:
        """Read the table from ``lake``: the target directory of its job or of a retention job, or ``catalog://``."""
        if lake.startswith(CATALOG_SCHEME):
            return spark.read.table(lake.removeprefix(CATALOG_SCHEME) + self.name)
        storage = VersionedTable(spark, f"{lake}/{self.folder}")
        schema = self._schema(spark)
        if not paths.exists(spark, storage.path):
            raise FileNotFoundError(f"there is no table {self.name} in {lake}")
        if not self.destination:
            return UpsertTable(
                storage, schema, ["transaction_id"], PUBLICATION_ORDER
            ).read()
        return (
            storage.read(schema)
            if storage.versions()
            else spark.read.schema(schema).parquet(storage.path)
        )

    def _schema(self, spark: SparkSession) -> StructType:
        df = topics.parse_valid_messages(
            empty_dataframe(spark, StructType.fromDDL(SCHEMAS["topic_messages"])),
            self.topic,
        )
        df = (
            self.destination.project(feeds.with_ingest_metadata(df))
            if self.destination
            else df
        )
        return (self.layout.with_partition_columns(df) if self.layout else df).schema


def _define_append_table(
    job: Callable, feed: feeds.Feed, place: int = 0
) -> LandedTable:
    destination = feed.destinations[place]
    return LandedTable(
        destination.table, job, feed.topic, destination.layout, destination
    )


TRANSACTIONS = _define_append_table(ingest.ingest_transactions, feeds.TRANSACTIONS)
SCREENINGS = _define_append_table(ingest.ingest_risk_scores, feeds.RISK_SCORES, place=1)
IDENTITY_VERDICTS = _define_append_table(ingest.ingest_kyc_verdicts, feeds.KYC_VERDICTS)
MERCHANTS = _define_append_table(ingest.ingest_merchants, feeds.MERCHANTS)
BOND_PRICES = _define_append_table(ingest.ingest_bond_prices, feeds.BOND_PRICES)
CURRENT_TRANSACTIONS = LandedTable(
    "transactions.current_transactions", merge_transactions, topics.TRANSACTIONS
)
SETTLEMENT_STATUS = LandedTable(
    "transactions.settlement_status",
    ingest.ingest_settlement_status,
    topics.SETTLEMENTS,
    replace(BY_BOOKING_DAY, sort_by=()),
)


def ingest_to_new_lake(spark: SparkSession, data_dir: str, *tables: LandedTable) -> str:
    """Run the tables' jobs to ingest the messages in ``data_dir`` into a new lake, and return its root path."""
    warehouse = open_warehouse(spark, None)
    options = StreamOptions(warehouse.root, namespace_prefix=warehouse.namespace_prefix)
    for table in tables:
        warehouse.claim(table.name)
    run_in_parallel(
        spark,
        {table.job for table in tables},
        lambda job: job(spark, data_dir, options),
    )
    return warehouse.root


def read_landed(
    spark: SparkSession, data_dir: str, lake: str | None, *tables: LandedTable
) -> list[DataFrame]:
    """Read the tables from ``lake``. If no lake is given, ingest the messages in ``data_dir`` first."""
    lake = lake or ingest_to_new_lake(spark, data_dir, *tables)
    return [table.read(spark, lake) for table in tables]
