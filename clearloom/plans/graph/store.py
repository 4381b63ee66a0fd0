"""Parquet storage and RDF export for graphs."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clearloom.functions.rdf import TRIPLE_COLUMNS, serialize_triple, turtle_prefixes
from clearloom.operators.patterns import Graph, TripleTable
from clearloom.operators.shapes import union_with_label, union_all
from clearloom.parallel import run_in_parallel
from clearloom.plans.graph.mappings import get_graph_names, map_graphs
from clearloom.sources.tables import read_named_tables, create_small_table
from clearloom.sources.versioned import Version, VersionedTable

Graphs = Mapping[str, Graph]
Compression = Literal["gzip", "none"]

TRIPLE_SCHEMA = StructType([StructField(name, StringType()) for name in TRIPLE_COLUMNS])

# Each write task sorts its triples by predicate in memory, at about 200 bytes per triple.
TRIPLES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TripleStore:
    """Stores distinct triples partitioned by predicate, in one table per graph so domains publish independently."""

    spark: SparkSession
    path: str
    # Row counts of the versions this instance wrote, keyed by folder. Used only for task sizing; never affects results.
    _written: dict[str, Observation] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def insert(self, graphs: Graphs) -> DataFrame:
        """Insert and return the triples that are not yet stored. Idempotent across reruns and retries."""
        return union_all(
            run_in_parallel(
                self.spark, graphs, lambda name: self._insert(name, graphs[name])
            ).values()
        )

    def graph(self, name: str) -> TripleTable:
        return open_graph(self.spark, self.location(name))

    def growth(
        self, additions: Mapping[str, DataFrame], graph_names: Iterable[str]
    ) -> DataFrame:
        """Count the triples added by each named ``insert`` and the current ``stored_triples``, per graph and predicate.

        ``additions`` must be unmodified ``insert`` results: whole files of this store, whose names contain their
        write ID. This allows a single scan of the store, adding each file's count to every total it belongs to.
        """
        stored = union_all(
            self.graph(name).triples().select("*", "_metadata.file_name")
            for name in graph_names
        )
        files = {
            name: _list_file_names(triples)
            for name, triples in {**additions, "stored_triples": stored}.items()
        }
        file_counts = stored.groupBy("graph", "predicate", "file_name").count()
        totals = (
            F.sum(when(col("counted_as") == name, col("count")).otherwise(0)).alias(
                name
            )
            for name in files
        )
        return (
            file_counts.join(union_with_label(files, "counted_as"), "file_name")
            .groupBy("graph", "predicate")
            .agg(*totals)
        )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _insert(self, name: str, graph: Graph) -> DataFrame:
        table = VersionedTable(self.spark, self.location(name), ["predicate"])
        if not (versions := table.versions()):
            return self._append(table, *self._spread(graph))
        stored_graph = TripleTable(table.read(TRIPLE_SCHEMA, versions))
        incoming, stored = self._spread(
            graph, stored_graph, stored_triples=self._count(table, versions)
        )
        # Both sides are co-partitioned, which groupBy can reuse. An anti-join would shuffle every triple again.
        combined = incoming.withColumn("is_stored", lit(False)).unionByName(
            stored.withColumn("is_stored", lit(True))
        )
        deduplicated = combined.groupBy(*TRIPLE_COLUMNS).agg(
            bool_or("is_stored").alias("is_stored")
        )
        return self._append(
            table, deduplicated.filter("NOT is_stored").drop("is_stored")
        )

    def _append(self, table: VersionedTable, triples: DataFrame) -> DataFrame:
        observation = Observation()
        appended = table.append(
            triples.observe(observation, count("*").alias("triples"))
        )
        self._written[table.folder(table.versions()[-1])] = observation
        return appended

    def _count(self, table: VersionedTable, versions: Sequence[Version]) -> int:
        """Count the triples in the given versions, scanning only those with no count observed at write time."""
        observations = {
            version: self._written.get(table.folder(version)) for version in versions
        }
        observed_count = sum(
            observation.get["triples"]
            for observation in observations.values()
            if observation
        )
        unobserved_versions = [
            version for version, observation in observations.items() if not observation
        ]
        return observed_count + (
            table.read(TRIPLE_SCHEMA, unobserved_versions).count()
            if unobserved_versions
            else 0
        )

    def _spread(
        self, graph: Graph, *stored_graphs: TripleTable, stored_triples: int = 0
    ) -> list[DataFrame]:
        """Co-partition the incoming and stored triples into partitions of bounded size.

        Partitions are up to ten times smaller if that improves parallelism. Triples are partitioned by subject,
        unless a subject in ``graph`` exceeds ``TRIPLES_PER_TASK``. If ``stored_graphs`` are given, the incoming
        triples may contain duplicates, which the later comparison with the stored triples removes.
        """
        full_partitions = (graph.extent.triples + stored_triples) / TRIPLES_PER_TASK
        num_partitions = max(
            1,
            ceil(full_partitions),
            min(ceil(10 * full_partitions), self.spark.sparkContext.defaultParallelism),
        )
        if graph.extent.per_subject > TRIPLES_PER_TASK:
            return [
                g.triples().repartition(
                    num_partitions, "subject", "predicate", "object"
                )
                for g in (graph, *stored_graphs)
            ]
        incoming = (
            graph.statements_by_subject(num_partitions)
            if stored_graphs
            else graph.triples_by_subject(num_partitions)
        )
        return [
            incoming,
            *(g.triples_by_subject(num_partitions) for g in stored_graphs),
        ]


def open_graph(spark: SparkSession, location: str) -> TripleTable:
    """Open a stored graph, which may be empty. Raises ``FileNotFoundError`` if it was never published."""
    return TripleTable(VersionedTable(spark, location).read(TRIPLE_SCHEMA))


def open_graphs(
    spark: SparkSession, data_dir: str, store: str | None, *tables: str
) -> Graphs:
    """Load the graphs for the given tables from ``store``, or map them on the fly if no store is given."""
    if store is None:
        return map_graphs(read_named_tables(spark, data_dir, *tables))
    return {
        name: TripleStore(spark, store).graph(name) for name in get_graph_names(tables)
    }


def write_n_triples(
    triples: DataFrame, path: str, ontology: str, compression: Compression = "none"
) -> DataFrame:
    """Overwrite the N-Triples export at ``path`` and read back its distinct lines."""
    table = _get_text_table(triples, path, compression)
    lines = table.replace(
        triples.select(serialize_triple(ontology).alias("value"))
    ).toDF("line")
    # Distinct triples serialize to the same line only if percent-encoding makes one IRI collide with another.
    may_be_duplicate = col("line").contains("%")
    return lines.filter(~may_be_duplicate).union(
        lines.filter(may_be_duplicate).distinct()
    )


def write_turtle(
    triples: DataFrame, path: str, ontology: str, compression: Compression = "none"
) -> DataFrame:
    """Overwrite the Turtle export at ``path`` and return its lines. Each file declares prefixes to be self-contained."""
    # Each task writes one file, and the lower 33 bits of this ID hold the row number within the partition.
    is_first_row = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    header = when(is_first_row, turtle_prefixes(ontology)).otherwise("")
    lines = triples.select(
        concat(header, serialize_triple(ontology, abbreviate=True)).alias("value")
    )
    return _get_text_table(triples, path, compression).replace(lines).toDF("line")


def _list_file_names(rows: DataFrame) -> DataFrame:
    names = {(path.rpartition("/")[2],) for path in rows.inputFiles()}
    return create_small_table(rows.sparkSession, names, "file_name string")


def _get_text_table(
    triples: DataFrame, path: str, compression: Compression
) -> VersionedTable:
    options = {"lineSep": "\n", "maxRecordsPerFile": "0"}
    # Lines are mostly repeated IRIs, which compress well even at the fastest gzip level.
    options |= {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    return VersionedTable(
        triples.sparkSession, path, file_format="text", options=options
    )
