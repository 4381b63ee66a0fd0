"""Breadth-first search over an edge table."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clearloom.operators.joins import splittable_join
from clearloom.sources.workspace import materialize

# Launching a job costs more than a few redundant edge traversals, so each step batches this many hops.
_HOPS_PER_STEP = 4


def shortest_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin`` via ``source`` -> ``target`` edges, with its ``distance``.

    There is no depth limit; the search stops when it finds no new nodes, so cycles are safe. Each step
    expands only the previous step's frontier and is materialized to shared storage, which truncates the
    lineage and limits recomputation after executor loss to one step.
    """
    edges = materialize(
        edges.select(col("source").alias("node"), "target").dropna().distinct()
    )
    frontier = visited = origins.select(
        "origin", col("origin").alias("node"), lit(0).alias("distance")
    ).distinct()
    for distance in count(1):
        frontier = (
            splittable_join(frontier, edges, ["node"])
            .select(
                "origin", col("target").alias("node"), lit(distance).alias("distance")
            )
            .distinct()
        )
        visited = visited.union(frontier)
        if distance % _HOPS_PER_STEP == 0:
            visited = materialize(
                visited.groupBy("origin", "node").agg(
                    F.min("distance").alias("distance")
                )
            )
            frontier = visited.filter(col("distance") == distance)
            if frontier.isEmpty():
                break
    return visited.filter(col("distance") > 0)
