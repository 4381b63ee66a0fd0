"""Connected components by iterative joins (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from clearloom.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable node) for a materialized table of id pairs.

    The smallest node of each component is omitted. In each iteration, a node takes its smallest neighbour as its
    parent, shortcuts to its grandparent, and moves its other edges to its parent, so even long chains converge
    quickly. Every iteration is materialized to the shared folder. Both sides of each join come directly from a
    shuffle, which lets adaptive query execution split the skewed partition of a high-degree node.
    """
    edges = _orient_edges(pairs, *map(col, pairs.columns))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("neighbour").alias("parent"),
                (F.min("neighbour") < F.max("neighbour")).alias("undecided"),
            )
        )
        neighbour_parents = parents.select(
            col("node").alias("neighbour"), col("parent").alias("above")
        )
        grandparents = parents.withColumnRenamed("parent", "neighbour").join(
            neighbour_parents, "neighbour", "left"
        )
        if not grandparents.filter(col("undecided") | col("above").isNotNull()).count():
            return parents.select("node", col("parent").alias("component"))
        new_src = when(col("neighbour") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        joined_edges = edges.join(parents, "node").join(
            neighbour_parents, "neighbour", "left"
        )
        edges = materialize(
            _orient_edges(
                joined_edges, new_src, coalesce("above", "neighbour")
            ).distinct()
        )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    return edges.filter(src != dst).select(*endpoints)
