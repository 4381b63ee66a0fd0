"""RDF terms as columns, with N-Triples and Turtle serialization.

In a triple table, classes and properties of the platform's ontology are unprefixed names such as ``Customer``,
standard ones use the prefix ``rdf:``, ``rdfs:`` or ``xsd:``, and entities have full IRIs.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from clearloom.functions import ColumnOrName, as_column
from clearloom.functions.times import Instant, format_iso

RDF_TYPE = "rdf:type"
IRI = "@id"
TRIPLE_COLUMNS = ("graph", "subject", "predicate", "object", "datatype")

# Standard W3C namespaces.
NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}

# Characters that N-Triples forbids in IRIs or escapes in literals. The backslash must be escaped first.
_FORBIDDEN_IN_IRI = r'[\x00-\x20\\<>"{}|^`]'
_LITERAL_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


class Term(NamedTuple):
    """The object of a triple: its lexical form, datatype (``IRI`` or an XSD type) and whether it is constant.

    Timestamp terms also keep their source column in ``instant``, so time filters can be pushed down to the scan.
    """

    lexical: Column
    datatype: str
    is_constant: bool = False
    instant: Column | None = None


def constant(term: Term) -> Term:
    """Mark a term as constant. It must be non-null and reference no columns."""
    return term._replace(is_constant=True)


def iri_term(iri: Column) -> Term:
    return Term(iri, IRI)


def literal(value: ColumnOrName, xsd_type: str = "string") -> Term:
    return Term(as_column(value).cast("string"), f"xsd:{xsd_type}")


def date_time(time: Instant) -> Term:
    return Term(format_iso(time), "xsd:dateTime", instant=as_column(time))


def serialize_triple(ontology: str, abbreviate: bool = False) -> Column:
    """Serialize a triple as one line of N-Triples, or of Turtle using ``turtle_prefixes`` if ``abbreviate`` is set."""
    subject, predicate, object_iri, datatype = (
        _name(F.col(col), ontology, abbreviate) for col in TRIPLE_COLUMNS[1:]
    )
    escaped = F.col("object")
    for character, escape in _LITERAL_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    suffix = when(F.col("datatype") == "xsd:string", "").otherwise(
        concat(lit("^^"), datatype)
    )
    value = when(F.col("datatype") == IRI, object_iri).otherwise(
        concat(lit('"'), escaped, lit('"'), suffix)
    )
    return concat_ws(" ", subject, predicate, value, lit("."))


def turtle_prefixes(ontology: str) -> str:
    return "".join(
        f"@prefix {prefix}: <{iri}> .\n"
        for prefix, iri in {"": ontology, **NAMESPACES}.items()
    )


def _name(name: Column, ontology: str, abbreviate: bool) -> Column:
    """Serialize a vocabulary name or full IRI.

    Vocabulary names come from code and are safe. Full IRIs come from data and may need percent-encoding.
    """

    def qualify_name(prefix: str, namespace: str, local_name: Column) -> Column:
        if abbreviate:
            return concat(lit(f"{prefix}:"), local_name)
        return concat(lit(f"<{namespace}"), local_name, lit(">"))

    serialized = when(~name.contains(":"), qualify_name("", ontology, name))
    for prefix, namespace in NAMESPACES.items():
        local_name = substring_index(name, ":", -1)
        serialized = serialized.when(
            name.startswith(f"{prefix}:"), qualify_name(prefix, namespace, local_name)
        )
    return serialized.otherwise(concat(lit("<"), _percent_encode(name), lit(">")))


def _percent_encode(iri: Column) -> Column:
    def encode(character: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(character))
        return when(character.rlike(_FORBIDDEN_IN_IRI), encoded).otherwise(character)

    return when(
        iri.rlike(_FORBIDDEN_IN_IRI), array_join(transform(split(iri, ""), encode), "")
    ).otherwise(iri)
