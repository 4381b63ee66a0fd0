"""Triple pattern matching against one or more graphs, implemented as joins over triple tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from clearloom.functions.rdf import RDF_TYPE
from clearloom.functions.times import parse_iso
from clearloom.operators.joins import splittable_join
from clearloom.operators.shapes import union_all
from clearloom.operators.versions import top_per_key


@dataclass(frozen=True)
class Var:
    """A query variable, which becomes a result column of the given Spark type.

    Attributes:
        optional: a subject without the property still matches, with null. Not valid in a subject's first pattern.
        needed: a hint that only a subject's N smallest values are required, or its largest if negative.
            The rest may be pruned before values are joined.
        since: an inclusive lower bound on timestamp values. Earlier values are filtered out at read time.
    """

    name: str
    type: str = "string"
    optional: bool = False
    needed: int | None = None
    since: datetime | None = None

    def typed(self, column: str | None = None) -> Column:
        column = column or self.name
        return (
            parse_iso(column)
            if self.type == "timestamp"
            else col(column).try_cast(self.type)
        )


PropertyBindings = Sequence[tuple[str, Var]]


class Extent(NamedTuple):
    """Upper bounds on a graph's total and per-subject triple counts, including duplicates."""

    triples: int
    per_subject: int

    @classmethod
    def of(cls, df: DataFrame, triples_per_row: int = 1) -> "Extent":
        """Count rows by subject hash to avoid shuffling strings."""
        counts = (
            df.groupBy(xxhash64("subject"))
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        return cls(*((count or 0) * triples_per_row for count in counts))


class Graph(ABC):
    @abstractmethod
    def triples(self, predicate: str | None = None) -> DataFrame:
        """Return the distinct triples, optionally filtered by predicate."""

    @cached_property
    def extent(self) -> Extent:
        return Extent.of(self.triples())

    def triples_by_subject(self, num_partitions: int) -> DataFrame:
        """Return the distinct triples, hash-partitioned by subject."""
        return self.triples().repartition(num_partitions, "subject")

    def statements_by_subject(self, num_partitions: int) -> DataFrame:
        """Like ``triples_by_subject``, but may return duplicates. Intended for callers that deduplicate anyway."""
        return self.triples_by_subject(num_partitions)

    def by_class(self) -> Sequence[tuple[Column | None, "Graph"]]:
        """Return subgraphs with disjoint subjects, each paired with the single class of its subjects, if known."""
        return [(None, self)]

    def triples_with_class(self) -> DataFrame:
        """Return the distinct triples with ``sole_class``, the subject's only class in this graph.

        ``sole_class`` is null if determining it requires a lookup.
        """
        return union_all(
            subgraph.triples().withColumn("sole_class", lit(rdf_class).cast("string"))
            for rdf_class, subgraph in self.by_class()
        )

    def triples_since(self, predicate: str, since: datetime) -> DataFrame:
        """Return the triples of one predicate whose object is a timestamp at or after ``since``."""
        return self.triples(predicate).filter(parse_iso("object") >= since)

    def describe(self, properties: PropertyBindings) -> DataFrame:
        """Return subjects with the given properties, with a column per property and a row per combination of objects."""
        result_df = None
        for index, (predicate, variable) in enumerate(properties):
            triples = (
                self.triples_since(predicate, variable.since)
                if variable.since
                else self.triples(predicate)
            )
            objects = triples.select("subject", col("object").alias(f"object_{index}"))
            if limit := variable.needed:
                value = variable.typed(f"object_{index}")
                objects = top_per_key(
                    objects,
                    ["subject"],
                    [value if limit > 0 else value.desc()],
                    abs(limit),
                )
            how = "left" if variable.optional else "inner"
            result_df = (
                objects
                if result_df is None
                else splittable_join(result_df, objects, ["subject"], how)
            )
        return result_df


@dataclass(frozen=True, eq=False)
class TripleTable(Graph):
    """A graph backed by distinct rows. If they are stored partitioned by predicate, a pattern scans one partition."""

    rows: DataFrame

    def triples(self, predicate: str | None = None) -> DataFrame:
        return (
            self.rows
            if predicate is None
            else self.rows.filter(col("predicate") == predicate)
        )


class Pattern(NamedTuple):
    """A triple pattern to match against one graph. Any position may be a variable."""

    graph: Graph
    subject: Var | str
    predicate: Var | str
    object: Var | str


def subject_patterns(
    graph: Graph,
    subject: Var | str,
    rdf_class: str | None = None,
    **properties: Var | str,
) -> list[Pattern]:
    """Build the patterns that match one subject's class and properties."""
    objects_by_predicate = ({RDF_TYPE: rdf_class} if rdf_class else {}) | properties
    return [
        Pattern(graph, subject, predicate, value)
        for predicate, value in objects_by_predicate.items()
    ]


def match_patterns(*patterns: Pattern) -> DataFrame:
    """Return the distinct variable bindings that satisfy all patterns. Terms are compared as strings.

    Consecutive patterns with the same subject are evaluated as a group, and the groups are joined in the order
    given. Each must share a variable with an earlier one, which prevents cross joins.
    """
    pattern_groups = groupby(
        patterns,
        lambda pattern: (
            pattern
            if isinstance(pattern.predicate, Var)
            else (pattern.graph, pattern.subject)
        ),
    )
    bindings, *remaining_bindings = (
        _bind_variables(list(dict.fromkeys(group))) for _, group in pattern_groups
    )
    for group_bindings in remaining_bindings:
        bindings = splittable_join(
            bindings, group_bindings, _shared_variables(bindings, group_bindings)
        )
    variables = {
        term.name: term
        for pattern in patterns
        for term in pattern
        if isinstance(term, Var)
    }
    return bindings.select(
        *(variable.typed().alias(name) for name, variable in variables.items())
    )


def optional(
    bindings: DataFrame, *patterns: Pattern, default: object = None
) -> DataFrame:
    """Left join ``bindings`` to the matches of a pattern group, filling nulls in the new columns with ``default``."""
    optional_bindings = match_patterns(*patterns)
    join_keys = _shared_variables(bindings, optional_bindings)
    added_cols = (
        coalesce(name, lit(default)).alias(name)
        for name in optional_bindings.columns
        if name not in join_keys
    )
    return splittable_join(bindings, optional_bindings, join_keys, "left").select(
        *bindings.columns, *added_cols
    )


def _shared_variables(left: DataFrame, right: DataFrame) -> list[str]:
    if shared := [name for name in right.columns if name in left.columns]:
        return shared
    raise ValueError(
        f"the patterns over {right.columns} share no variable with those over {left.columns}"
    )


def _bind_variables(patterns: Sequence[Pattern]) -> DataFrame:
    """The bindings of patterns about one subject, or of a single pattern with a variable predicate."""
    graph, subject, predicate, value = patterns[0]
    if isinstance(predicate, Var):
        matched_df = graph.triples().select("subject", "predicate", "object")
        terms = (subject, predicate, value)
    else:
        properties = [
            (
                pattern.predicate,
                pattern.object if isinstance(pattern.object, Var) else Var("fixed"),
            )
            for pattern in patterns
        ]
        matched_df = graph.describe(properties)
        terms = (subject, *(pattern.object for pattern in patterns))
    bound_cols: dict[str, Column] = {}
    for column, term in zip(map(col, matched_df.columns), terms):
        if not isinstance(term, Var):
            matched_df = matched_df.filter(column == term)
        elif term.name in bound_cols:
            matched_df = matched_df.filter(column == bound_cols[term.name])
        else:
            bound_cols[term.name] = column
    return matched_df.select(
        *(column.alias(name) for name, column in bound_cols.items())
    )
