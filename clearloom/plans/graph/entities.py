"""Graphs whose triples are computed from table rows on demand."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    explode_outer,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from clearloom.functions.rdf import IRI, RDF_TYPE, Term
from clearloom.functions.times import parse_iso
from clearloom.operators.patterns import Extent, Graph, PropertyBindings
from clearloom.operators.shapes import with_column_once, union_all
from clearloom.sources.workspace import materialize

# Maximum number of value combinations per subject that a single task may explode.
MAX_COMBINATIONS = 1000


@dataclass(frozen=True, eq=False)
class EntityMapping(Graph):
    """A mapping from table rows to triples. Triples with a null subject or object are dropped.

    Multiple rows may have the same subject.
    """

    graph: str
    rows: DataFrame
    subject: Column
    properties: Mapping[str, Term]

    def triples(self, predicate: str | None = None) -> DataFrame:
        return self._statements(self._subjects, predicate).distinct()

    @cached_property
    def extent(self) -> Extent:
        return Extent.of(self._subjects, len(self.properties))

    def statements_by_subject(self, num_partitions: int) -> DataFrame:
        """Return statements partitioned by subject, in one scan and one shuffle even with duplicate subjects."""
        return self._statements(
            self._subjects.repartition(num_partitions, "subject"), None
        )

    @property
    def sole_class(self) -> Column | None:
        """The RDF class of all subjects, or None if it is unmapped or may vary by row."""
        term = self.properties.get(RDF_TYPE)
        return term.lexical if term and term.is_constant else None

    def triples_since(self, predicate: str, since: datetime) -> DataFrame:
        return replace(
            self, rows=self.rows.filter(self._is_since(predicate, since))
        ).triples(predicate)

    def describe(self, bindings: PropertyBindings) -> DataFrame:
        """Return the requested properties per subject. Constant properties, such as the class, skip the join."""
        terms = [self.properties[name] for name, _ in bindings]
        join_indices = [
            index
            for index, term in enumerate(terms)
            if not term.is_constant or bindings[index][1].since
        ] or [0]
        joined_cols = {
            index: col(f"object_{position}")
            for position, index in enumerate(join_indices)
        }
        object_cols = (
            joined_cols.get(index, term.lexical).alias(f"object_{index}")
            for index, term in enumerate(terms)
        )
        return (
            super()
            .describe([bindings[index] for index in join_indices])
            .select("subject", *object_cols)
        )

    @cached_property
    def _subjects(self) -> DataFrame:
        return with_column_once(self.rows, "subject", self.subject).filter(
            "subject IS NOT NULL"
        )

    def _is_since(self, predicate: str, since: datetime) -> Column:
        term = self.properties[predicate]
        return (
            parse_iso(term.lexical) if term.instant is None else term.instant
        ) >= since

    def _statements(self, rows: DataFrame, predicate: str | None) -> DataFrame:
        property_structs = (
            struct(
                lit(name).alias("predicate"),
                lexical.alias("object"),
                lit(datatype).alias("datatype"),
            )
            for name, (lexical, datatype, *_) in self.properties.items()
            if predicate in (None, name)
        )
        triples = rows.select(
            lit(self.graph).alias("graph"), "subject", inline(array(*property_structs))
        )
        return triples.filter("object IS NOT NULL")


class DuplicateSubjects(NamedTuple):
    """The materialized hashes of duplicate subjects, and the maximum row count for any subject."""

    hashes: DataFrame
    most_rows: int


@dataclass(frozen=True, eq=False)
class UniqueEntityMapping(EntityMapping):
    """An entity mapping whose subject IRI is derived from the table's unique ID.

    Duplicate subjects occur only for the few IDs that normalize to the same value, and are listed in ``shared``.
    Every other row is a complete entity, so its triples need no deduplication or joins.
    """

    shared: DuplicateSubjects

    def triples(self, predicate: str | None = None) -> DataFrame:
        unique_df, duplicates_df = self._split
        unique_triples = self._statements(unique_df, predicate)
        return (
            unique_triples
            if duplicates_df is None
            else unique_triples.union(
                self._statements(duplicates_df, predicate).distinct()
            )
        )

    @cached_property
    def extent(self) -> Extent:
        return Extent(
            self.rows.count() * len(self.properties),
            self.shared.most_rows * len(self.properties),
        )

    def triples_by_subject(self, num_partitions: int) -> DataFrame:
        """Repartition rows by subject before exploding them into triples, which are much larger to shuffle."""
        unique_df, duplicates_df = self._split
        unique_triples = self._statements(
            unique_df.repartition(num_partitions, "subject"), None
        )
        if duplicates_df is None:
            return unique_triples
        return unique_triples.union(
            self._statements(
                duplicates_df.repartition(num_partitions, "subject"), None
            ).distinct()
        )

    def describe(self, bindings: PropertyBindings) -> DataFrame:
        unique_df, duplicates_df = self._split
        object_cols = {
            f"object_{index}": self.properties[name].lexical
            for index, (name, _) in enumerate(bindings)
        }
        for (predicate, variable), name in zip(bindings, object_cols):
            is_bound = col(name).isNotNull()
            if variable.since:
                is_bound = self._is_since(predicate, variable.since)
                object_cols[name] = when(is_bound, object_cols[name])
            is_entity_iri = (
                predicate != RDF_TYPE and self.properties[predicate].datatype == IRI
            )
            unique_df = (
                with_column_once(unique_df, name, object_cols[name])
                if is_entity_iri
                else unique_df.withColumn(name, object_cols[name])
            )
            unique_df = unique_df if variable.optional else unique_df.filter(is_bound)
        result_df = unique_df.select("subject", *object_cols)
        return (
            result_df
            if duplicates_df is None
            else result_df.union(
                self._describe_shared(duplicates_df, bindings, object_cols)
            )
        )

    def _describe_shared(
        self,
        duplicates_df: DataFrame,
        bindings: PropertyBindings,
        object_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Return the requested properties for duplicate subjects.

        Uses a single aggregation unless a subject could exceed ``MAX_COMBINATIONS``, in which case it falls back
        to joins, which Spark can split across tasks.
        """
        if (
            self.shared.most_rows
            ** sum(not self.properties[name].is_constant for name, _ in bindings)
            > MAX_COMBINATIONS
        ):
            return EntityMapping(
                self.graph, duplicates_df, col("subject"), self.properties
            ).describe(bindings)
        duplicates_df = duplicates_df.groupBy("subject").agg(
            *(collect_set(value).alias(name) for name, value in object_cols.items())
        )
        for (_, variable), name in zip(bindings, object_cols):
            duplicates_df = duplicates_df.withColumn(
                name, explode_outer(name) if variable.optional else explode(name)
            )
        return duplicates_df

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        """Rows with a unique subject, and rows with a duplicate subject (None if there are no duplicates)."""
        if self.shared.most_rows == 1:
            return self._subjects, None
        hashed_df = self._subjects.withColumn("_hash", xxhash64("subject"))
        duplicate_hashes = self.shared.hashes
        return hashed_df.join(duplicate_hashes, "_hash", "left_anti"), hashed_df.join(
            duplicate_hashes, "_hash", "left_semi"
        )


def find_duplicate_subjects(rows: DataFrame, subject: Column) -> DuplicateSubjects:
    """Find subjects that occur in multiple rows, grouping by hash to avoid shuffling strings.

    A hash collision causes a false positive, which adds a little work but does not affect results.
    """
    counts = materialize(
        rows.groupBy(xxhash64(subject).alias("_hash")).count().filter("count > 1")
    )
    return DuplicateSubjects(
        counts.drop("count"), counts.agg(F.max("count")).first()[0] or 1
    )


@dataclass(frozen=True, eq=False)
class MappedGraph(Graph):
    """A domain graph made up of entity mappings for several classes, with disjoint subjects."""

    name: str
    parts: Sequence[EntityMapping]

    def triples(self, predicate: str | None = None) -> DataFrame:
        dfs = [
            part.triples(predicate)
            for part in self.parts
            if predicate in (None, *part.properties)
        ]
        return union_all(dfs) if dfs else self.triples(RDF_TYPE).limit(0)

    @cached_property
    def extent(self) -> Extent:
        triple_counts, per_subject_counts = zip(*(part.extent for part in self.parts))
        return Extent(sum(triple_counts), max(per_subject_counts))

    def triples_by_subject(self, num_partitions: int) -> DataFrame:
        return union_all(part.triples_by_subject(num_partitions) for part in self.parts)

    def statements_by_subject(self, num_partitions: int) -> DataFrame:
        return union_all(
            part.statements_by_subject(num_partitions) for part in self.parts
        )

    def by_class(self) -> Sequence[tuple[Column | None, Graph]]:
        return [(part.sole_class, replace(self, parts=[part])) for part in self.parts]

    def describe(self, bindings: PropertyBindings) -> DataFrame:
        dfs = [
            part.describe(bindings)
            for part in self.parts
            if part.properties.keys() >= dict(bindings).keys()
        ]
        return union_all(dfs) if dfs else super().describe(bindings)
