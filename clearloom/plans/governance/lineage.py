"""Table lineage derived from successful writes in the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from clearloom.operators.reachability import shortest_distances
from clearloom.sources.audit import is_ingest_run, succeeded


def build_lineage_edges(audit_log: DataFrame) -> DataFrame:
    """Return a ``source`` -> ``target`` edge for each source table of a successful write."""
    writes = audit_log.filter((col("request_action") == "write") & succeeded())
    return writes.select(
        explode("source_tables").alias("source"), col("data_table").alias("target")
    )


def get_ingested_tables(audit_log: DataFrame) -> DataFrame:
    return audit_log.filter(is_ingest_run() & succeeded()).select("data_table")


def find_downstream_tables(edges: DataFrame, changed_tables: DataFrame) -> DataFrame:
    """Return each changed table's downstream tables, excluding itself, with their shortest-path distance."""
    distances = shortest_distances(edges, changed_tables.toDF("origin"))
    return distances.toDF("changed_table", "affected_table", "distance")
