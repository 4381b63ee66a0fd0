"""Jobs that publish and query the domain graphs.

Publishing jobs insert into the triple store at ``store`` (by default a new one in the shared work directory) and
return the stored graph. Reruns with the same ``as_of`` are idempotent; a different ``as_of`` adds an ingestion time
to every entity. Query jobs read ``store`` if it is set, and otherwise map the tables in ``data_dir`` on the fly.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF
from clearloom.functions.identity import DEFAULT_SCHEME, IriScheme
from clearloom.functions.rdf import RDF_TYPE
from clearloom.operators.shapes import union_with_label, union_all
from clearloom.parallel import run_in_parallel
from clearloom.plans.graph import ontology, people, questions
from clearloom.plans.graph.entities import MappedGraph
from clearloom.plans.graph.mappings import ACCOUNTS, RISK, TRANSACTIONS, map_graphs
from clearloom.plans.graph.store import (
    Compression,
    TripleStore,
    open_graphs,
    write_n_triples,
    write_turtle,
)
from clearloom.sources.tables import read_named_tables
from clearloom.sources.versioned import publish
from clearloom.sources.workspace import new_work_path

# Tables covered by the shared ontology.
CORE_TABLES = (
    "customers",
    "customer_accounts",
    "payments",
    "counterparties",
    "risk_profiles",
)


def accounts_graph(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Publish customers and their accounts as the accounts graph, with ``as_of`` as the ingestion time.

    Accounts without a registered owner are quarantined in ``<store>/orphan_accounts``. With ``strict``, any
    orphan account fails the job before any triples are written.
    """
    store = store or new_work_path(spark, "graphs")
    tables = read_named_tables(spark, data_dir, "customers", "customer_accounts")
    orphans = people.filter_unknown_customers(
        tables["customer_accounts"], tables["customers"]
    )
    orphans = publish(orphans, store, "orphan_accounts")
    if strict:
        people.require_no_orphans(orphans)
    return _publish_graph(spark, map_graphs(tables, scheme, as_of)[ACCOUNTS], store)


def transactions_graph(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish payments and counterparties as the transactions graph, with ``as_of`` as the ingestion time."""
    tables = read_named_tables(spark, data_dir, "payments", "counterparties")
    return _publish_graph(spark, map_graphs(tables, scheme, as_of)[TRANSACTIONS], store)


def risk_graph(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish risk profiles as the risk graph, with ``as_of`` as the ingestion time."""
    tables = read_named_tables(spark, data_dir, "risk_profiles")
    return _publish_graph(spark, map_graphs(tables, scheme, as_of)[RISK], store)


def support_ticket_graph(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Add support tickets to the risk graph, with ``as_of`` as the ingestion time."""
    tables = read_named_tables(spark, data_dir, "support_tickets", "customers")
    return _publish_graph(spark, map_graphs(tables, scheme, as_of)[RISK], store)


def graph_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
    as_of: datetime = DEFAULT_AS_OF,
    compression: Compression = "gzip",
) -> DataFrame:
    """Write each graph to ``<target>/n_triples/<graph>`` and ``<target>/turtle/<graph>`` for RDF tools.

    Overwrites the previous export and returns the N-Triples lines. Files are gzipped by default, as is usual for
    RDF dumps; set ``compression`` to none for plain text, at about ten times the size.
    """
    target = target or new_work_path(spark, "graph_export")
    graphs = map_graphs(read_named_tables(spark, data_dir, *CORE_TABLES), scheme, as_of)
    triples = {name: graph.triples() for name, graph in graphs.items()}
    writers = {"n_triples": write_n_triples, "turtle": write_turtle}

    def write_graph(output: tuple[str, str]) -> DataFrame:
        rdf_format, graph = output
        return writers[rdf_format](
            triples[graph],
            f"{target}/{rdf_format}/{graph}",
            scheme.ontology,
            compression,
        )

    exports = run_in_parallel(spark, product(writers, graphs), write_graph)
    return union_with_label(
        {graph: exports["n_triples", graph] for graph in graphs}, "graph"
    )


def ontology_export(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    declarations: str | None = None,
    target: str | None = None,
    scheme: IriScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Export the ontology triples to ``<target>/ontology`` and return them with each term's usage count.

    Overwrites the ``n_triples`` and ``turtle`` subdirectories. ``declarations`` is the path to a CSV file
    (predicate, domain, range) to use instead of the shared ontology.
    """
    output_dir = f"{target or new_work_path(spark, 'ontology_export')}/ontology"
    ontology_triples = ontology.declarations_to_triples(
        ontology.read_declarations(spark, declarations)
    )
    write_turtle(ontology_triples, f"{output_dir}/turtle", scheme.ontology)
    exported_triples = ontology.parse_ontology_ntriples(
        write_n_triples(ontology_triples, f"{output_dir}/n_triples", scheme.ontology),
        scheme.ontology,
    )
    graphs = open_graphs(spark, data_dir, store, *CORE_TABLES).values()
    return ontology.with_use_counts(
        exported_triples, union_all(graph.triples() for graph in graphs)
    )


def customer_identity_map(
    spark: SparkSession, data_dir: str, scheme: IriScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each person's IRI and row counts across domains, and report IRI collisions."""
    return people.build_identity_map(
        read_named_tables(spark, data_dir, "customers", *people.REFERENCING_TABLES),
        scheme,
    )


def dangling_customer_links(
    spark: SparkSession, data_dir: str, scheme: IriScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Find accounts, payments and risk profiles with no matching registered customer."""
    return people.find_dangling_links(
        read_named_tables(spark, data_dir, "customers", *people.REFERENCING_TABLES),
        scheme,
    )


def ontology_conformance(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    declarations: str | None = None,
) -> DataFrame:
    """Find triples that use an undeclared property or violate a property's declared domain or range.

    ``declarations`` is the path to a CSV file (predicate, domain, range) to use instead of the shared ontology.
    """
    graphs = open_graphs(
        spark, data_dir, store, *CORE_TABLES, "support_tickets"
    ).values()
    triples = union_all(graph.triples_with_class() for graph in graphs)
    type_triples = union_all(graph.triples(RDF_TYPE) for graph in graphs)
    return ontology.find_ontology_violations(
        triples, type_triples, ontology.read_declarations(spark, declarations)
    )


def graph_entity_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count entities and their triples per graph and class."""
    return questions.count_entities(open_graphs(spark, data_dir, store, *CORE_TABLES))


def graph_link_audit(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find customer IRIs with no matching customer, which cause cross-graph queries to silently drop rows."""
    graphs = open_graphs(
        spark,
        data_dir,
        store,
        "customers",
        "payments",
        "risk_profiles",
        "support_tickets",
    )
    return questions.audit_customer_links(graphs)


def counterparty_directory(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """List the counterparties in the transactions graph with their source system and ingestion time."""
    return questions.build_counterparty_directory(
        open_graphs(spark, data_dir, store, "counterparties")
    )


def customer_overview(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each customer's identity, risk ratings and payment count, joined across the three domains."""
    return questions.build_customer_overview(
        open_graphs(spark, data_dir, store, "customers", "payments", "risk_profiles")
    )


def account_payment_paths(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Join each customer's accounts and balances with their outgoing payments."""
    graphs = open_graphs(
        spark, data_dir, store, "customers", "customer_accounts", "payments"
    )
    return questions.find_account_payment_paths(graphs)


def graph_recent_payments(
    spark: SparkSession, data_dir: str, store: str | None = None, newest: int = 20
) -> DataFrame:
    """Return each debtor's latest payments with their properties and source system."""
    return questions.get_recent_payments(
        open_graphs(spark, data_dir, store, "payments"), newest
    )


def repeat_failures(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find customers with repeated failed payments to the same counterparty."""
    return questions.find_repeated_failures(
        open_graphs(spark, data_dir, store, "customers", "payments", "counterparties")
    )


def risk_watchlist(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return high and critical risk profiles with the customer's contact email."""
    return questions.build_watchlist(
        open_graphs(spark, data_dir, store, "customers", "risk_profiles")
    )


def compliance_violations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return non-compliant and suspended risk profiles with their KYC status and review notes."""
    return questions.find_compliance_violations(
        open_graphs(spark, data_dir, store, "risk_profiles")
    )


def _publish_graph(
    spark: SparkSession, graph: MappedGraph, store_path: str | None
) -> DataFrame:
    store = TripleStore(spark, store_path or new_work_path(spark, "graphs"))
    store.insert({graph.name: graph})
    return store.graph(graph.name).triples()
