"""The shared ontology definition and validation of triples against an ontology."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    replace,
    split,
    struct,
    when,
)

from clearloom.functions.rdf import IRI, NAMESPACES, RDF_TYPE
from clearloom.operators.joins import splittable_join
from clearloom.sources.files import read_csv
from clearloom.sources.tables import create_small_table
from clearloom.sources.workspace import materialize

DECLARATION_SCHEMA = "predicate string, domain string, range string"

# Class -> {property: range}, where a range is an XSD type or a class. Properties under None apply to any subject.
ONTOLOGY = {
    None: {
        RDF_TYPE: None,
        "sourceSystem": "xsd:string",
        "sourceIngestionTime": "xsd:dateTime",
    },
    "Customer": {
        "customerName": "xsd:string",
        "customerEmail": "xsd:string",
        "customerStatus": "xsd:string",
    },
    "Account": {
        "accountId": "xsd:string",
        "accountBalance": "xsd:decimal",
        "accountStatus": "xsd:string",
        "accountType": "xsd:string",
        "accountOwner": "Customer",
    },
    "Transaction": {
        "transactionId": "xsd:string",
        "transactionAmount": "xsd:decimal",
        "transactionStatus": "xsd:string",
        "transactionDate": "xsd:dateTime",
        "transactionDebtor": "Customer",
        "transactionCreditor": "Counterparty",
    },
    "Counterparty": {
        "counterpartyId": "xsd:string",
        "counterpartyName": "xsd:string",
        "counterpartyType": "xsd:string",
    },
    "RiskProfile": {
        "riskProfileId": "xsd:string",
        "riskScore": "xsd:decimal",
        "riskLevel": "xsd:string",
        "complianceStatus": "xsd:string",
        "kycStatus": "xsd:string",
        "fraudFlagsCount": "xsd:integer",
        "lastReviewDate": "xsd:dateTime",
        "nextReviewDate": "xsd:dateTime",
        "reviewNotes": "xsd:string",
        "forCustomer": "Customer",
    },
}


def read_declarations(spark: SparkSession, csv_path: str | None = None) -> DataFrame:
    """Read property declarations from a CSV file, defaulting to the shared ontology."""
    if csv_path:
        return read_csv(spark, csv_path, DECLARATION_SCHEMA)
    rows = (
        (predicate, domain, range_)
        for domain, ranges in ONTOLOGY.items()
        for predicate, range_ in ranges.items()
    )
    return create_small_table(spark, rows, DECLARATION_SCHEMA)


def declarations_to_triples(declarations: DataFrame) -> DataFrame:
    """Convert declarations to RDFS triples defining each class, and each property with its domain and range."""
    predicate = col("predicate")
    domain = col("domain")
    range_ = col("range")
    rdf_type = lit(RDF_TYPE)
    statements = (
        (predicate, rdf_type, lit("rdf:Property")),
        (predicate, lit("rdfs:domain"), domain),
        (predicate, lit("rdfs:range"), range_),
        (domain, rdf_type, lit("rdfs:Class")),
        (when(~range_.startswith("xsd:"), range_), rdf_type, lit("rdfs:Class")),
    )
    triple_structs = (
        struct(s.alias("subject"), p.alias("predicate"), o.alias("object"))
        for s, p, o in statements
    )
    ontology_triples = declarations.filter(predicate != RDF_TYPE).select(
        inline(array(*triple_structs))
    )
    return ontology_triples.dropna().distinct().withColumn("datatype", lit(IRI))


def parse_ontology_ntriples(lines: DataFrame, namespace: str) -> DataFrame:
    """Parse N-Triples lines containing only vocabulary terms, compacting IRIs to the form used in triple tables."""
    line = col("line")
    for prefix, iri in {
        "": namespace,
        **{f"{prefix}:": iri for prefix, iri in NAMESPACES.items()},
    }.items():
        line = replace(line, lit(f"<{iri}"), lit(prefix))
    terms = split(line, "> ")
    return lines.select(
        *(
            terms[index].alias(name)
            for index, name in enumerate(("subject", "predicate", "object"))
        )
    )


def with_use_counts(ontology_triples: DataFrame, triples: DataFrame) -> DataFrame:
    """Add ``use_count``, the number of triples that use each ontology subject as their predicate or class."""
    term = when(col("predicate") == RDF_TYPE, col("object")).otherwise(col("predicate"))
    use_counts = triples.groupBy(term.alias("subject")).agg(
        count("*").alias("use_count")
    )
    return ontology_triples.join(use_counts, "subject", "left").fillna({"use_count": 0})


def find_ontology_violations(
    triples: DataFrame, type_triples: DataFrame, declarations: DataFrame
) -> DataFrame:
    """Return one row per invalid triple and violation type: undeclared, domain or range.

    Each triple is expanded into candidate violations, keyed by a node and the class it must have to be valid.
    Unconditional violations use the class "". The distinct keys, at most about one per entity, are anti-joined
    against the ``rdf:type`` triples in ``type_triples``, and only unmatched keys are joined back to their triples.

    ``triples`` may include the subject's class in a ``sole_class`` column. A domain matching that class then needs
    no lookup, so only links and actual violations are shuffled.
    """
    domain = col("domain")
    range_ = col("range")
    datatype = col("datatype")
    sole_class = col("sole_class") if "sole_class" in triples.columns else lit(None)
    domain_mismatch = domain.isNotNull() & ~domain.eqNullSafe(sole_class)
    range_mismatch = range_ != datatype
    links_to_class = (datatype == IRI) & ~range_.startswith("xsd:")
    checks = {
        "undeclared": (col("declared").isNull(), "subject", lit("")),
        "domain": (domain_mismatch, "subject", domain),
        "range": (range_mismatch, "object", when(links_to_class, range_).otherwise("")),
    }
    violation_structs = (
        when(
            condition,
            struct(
                lit(name).alias("violation"),
                col(node).alias("node"),
                required_class.alias("rdf_class"),
            ),
        )
        for name, (condition, node, required_class) in checks.items()
    )
    triple_cols = ("graph", "subject", "predicate", "object")
    candidates = (
        _filter_violation_candidates(
            triples, declarations, domain_mismatch | range_mismatch
        )
        .join(
            broadcast(declarations.withColumn("declared", lit(True))),
            "predicate",
            "left",
        )
        .select(*triple_cols, inline(array(*violation_structs)))
        .filter(col("violation").isNotNull())
    )
    join_keys = ["node", "rdf_class"]
    node_classes = type_triples.select("subject", "object").toDF(*join_keys)
    unmatched_keys = materialize(
        candidates.select(*join_keys)
        .distinct()
        .join(node_classes, join_keys, "left_anti")
    )
    violations = splittable_join(candidates, unmatched_keys, join_keys, "left_semi")
    return violations.select(*triple_cols, "violation").distinct()


def _filter_violation_candidates(
    triples: DataFrame, declarations: DataFrame, may_violate: Column
) -> DataFrame:
    """Drop triples that are known to conform to their predicate's only declaration.

    Spark pushes the broadcast anti-join down to where triples are generated, before the deduplication shuffles.
    """
    counted_df = declarations.withColumn(
        "declarations", count("*").over(Window.partitionBy("predicate"))
    )
    unique_declarations = counted_df.filter("declarations = 1").withColumnRenamed(
        "predicate", "property"
    )
    conforms = (col("predicate") == col("property")) & ~may_violate.eqNullSafe(True)
    return triples.join(broadcast(unique_declarations), conforms, "left_anti")
