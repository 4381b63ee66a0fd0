"""Test that deriving a subject's class from its source table is cheaper than a type lookup and gives the same results."""

import pytest
from pyspark.sql.functions import col

from clearloom.functions.rdf import RDF_TYPE, iri_term, literal
from clearloom.plans.graph import jobs, ontology, questions
from clearloom.plans.graph.entities import EntityMapping, MappedGraph
from clearloom.plans.graph.mappings import map_graphs
from clearloom.plans.graph.store import TRIPLE_SCHEMA, TripleStore
from clearloom.sources.schemas import RELATIONAL_SCHEMAS
from clearloom.sources.tables import read_named_tables, create_small_table
from tests.plan_text import get_executed_plan, count_shuffled_rows
from tests.rows import table, values, write_tables

EMPTY_TABLES = dict.fromkeys(RELATIONAL_SCHEMAS, ())

# Synthetic test data: null and empty keys and strings, duplicate rows, and IDs that differ in case or whitespace.
EDGE_CASE_TABLES = {
    "customers": [
        *[{"customer_id": "cus_1"}] * 2,
        {"customer_name": "Ada B"},
        {"email": None},
        {"kyc_id": ""},
    ],
    "customer_accounts": [
        {"account_id": "a"},
        {"account_id": " A", "balance": None},
        {"customer_kyc_id": "nobody"},
    ],
    "payments": [
        *[{"transaction_id": "pay"}] * 2,
        {"transaction_id": "PAY ", "counterparty_id": "nobody"},
        {"transaction_id": None},
        {"transaction_id": "", "customer_email": None, "status": None},
        {"customer_kyc_id": "nobody", "counterparty_id": None},
    ],
    "counterparties": [
        {"counterparty_id": "cp_1"},
        {"counterparty_id": "CP_1", "counterparty_name": None},
    ],
    "risk_profiles": [
        {"risk_id": "pay", "review_notes": ""},
        {"customer_kyc_id": "nobody"},
        {"risk_id": None},
    ],
    "support_tickets": [
        *[{"ticket_id": "pay"}] * 2,
        {"customer_id": None, "reason": None},
    ],
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def odd_store(spark, odd_dir, tmp_path_factory):
    store = TripleStore(spark, str(tmp_path_factory.mktemp("odd_store")))
    store.insert(map_graphs(read_named_tables(spark, odd_dir, *EDGE_CASE_TABLES)))
    return store.path


@pytest.fixture
def pets(spark):
    """Return a graph whose RDF classes come from a column. Rex has two classes and Tom has none."""
    rows = [
        ("rex", "Dog", "3"),
        ("rex", "Guard", "3"),
        ("fido", "Dog", None),
        ("tom", None, "5"),
    ]
    properties = {RDF_TYPE: iri_term(col("kind")), "age": literal("age", "integer")}
    pets_df = create_small_table(spark, rows, "name string, kind string, age string")
    return MappedGraph(
        "pets", [EntityMapping("pets", pets_df, col("name"), properties)]
    )


def test_ontology_conformance_shuffles_links_but_not_valid_literals(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payments = [{}] * 199 + [{"counterparty_id": "nobody"}]
    payees = [{"counterparty_id": f"cp_{i}"} for i in range(100)]
    data_dir = write_tables(
        tmp_path,
        **EMPTY_TABLES
        | {"customers": [{}], "payments": payments, "counterparties": payees},
    )
    violations_df = jobs.ontology_conformance(spark, data_dir)
    assert values(violations_df, "predicate", "violation") == [
        ("transactionCreditor", "range")
    ]
    link_count = 2 * len(payments)
    declaration_count = ontology.read_declarations(spark).count()
    assert (
        link_count
        <= count_shuffled_rows(violations_df)
        < link_count + declaration_count + 10
    )


def test_ontology_violations_match_for_mapped_and_stored_graphs(
    spark, odd_dir, odd_store, tmp_path
):
    ontology_path = tmp_path / "ontology.csv"
    ontology_path.write_text(
        "predicate,domain,range\n,Account,\nrdf:type,,\nrdf:type,,\nsourceSystem,Transaction,xsd:string\n"
        "transactionAmount,Transaction,xsd:integer\ntransactionCreditor,Transaction,Counterparty\n"
        "transactionId,Transaction,xsd:string\ntransactionId,Account,xsd:string\nforCustomer,RiskProfile,Customer\n"
    )
    violations = values(
        jobs.ontology_conformance(spark, odd_dir, declarations=str(ontology_path))
    )
    assert sorted(violations) == sorted(
        values(
            jobs.ontology_conformance(spark, "unused", odd_store, str(ontology_path))
        )
    )
    assert {
        (predicate, violation)
        for _, _, predicate, _, violation in violations
        if violation != "undeclared"
    } == {
        ("sourceSystem", "domain"),
        ("transactionAmount", "range"),
        ("transactionCreditor", "range"),
        ("transactionId", "domain"),
        ("forCustomer", "domain"),
        ("forCustomer", "range"),
    }


def test_falls_back_to_type_lookup_when_class_varies_by_row(spark, pets):
    declarations_df = create_small_table(
        spark,
        [(RDF_TYPE, None, None), ("age", "Guard", None)],
        ontology.DECLARATION_SCHEMA,
    )
    violations_df = ontology.find_ontology_violations(
        pets.triples_with_class(), pets.triples(RDF_TYPE), declarations_df
    )
    assert values(violations_df) == [("pets", "tom", "age", "5", "domain")]


def test_ontology_violations_handle_null_fields_and_duplicate_triples(spark):
    rows = [
        ("g", None, "age", "1", "xsd:integer"),
        ("g", "ada", None, "x", "xsd:string"),
        ("g", "ada", "age", None, "xsd:string"),
        ("g", "ada", "age", "", None),
        *[("g", "ada", "age", "old", "xsd:string")] * 2,
    ]
    triples_df = create_small_table(spark, rows, TRIPLE_SCHEMA.toDDL())
    declarations_df = create_small_table(
        spark, [("age", "Person", "xsd:integer")], ontology.DECLARATION_SCHEMA
    )
    violations = values(
        ontology.find_ontology_violations(
            triples_df, triples_df.limit(0), declarations_df
        ),
        "predicate",
        "object",
        "violation",
    )
    assert sorted(violations, key=str) == [
        ("age", "", "domain"),
        ("age", "old", "domain"),
        ("age", "old", "range"),
        ("age", None, "domain"),
        (None, "x", "undeclared"),
    ]


def test_mapped_entity_counts_avoid_object_hash_and_sort_aggregates(spark, odd_dir):
    plan = get_executed_plan(jobs.graph_entity_counts(spark, odd_dir))
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_edge_case_entity_counts_match_for_mapped_and_stored_graphs(
    spark, odd_dir, odd_store
):
    core_counts = [
        ("accounts", "Account", 1, 9),
        ("accounts", "Customer", 2, 7 + 6),
        ("risk_compliance", "RiskProfile", 2, 9 + 8),
        ("transactions", "Counterparty", 1, 7),
        ("transactions", "Transaction", 3, 11 + 7 + 8),
    ]
    ticket_counts = ("risk_compliance", "SupportTicket", 2, 7 + 5)
    assert sorted(values(jobs.graph_entity_counts(spark, odd_dir))) == core_counts
    assert sorted(
        values(jobs.graph_entity_counts(spark, "unused", odd_store))
    ) == sorted([*core_counts, ticket_counts])


def test_count_entities_counts_subjects_in_each_class_and_omits_empty_classes(
    spark, pets
):
    graphs = map_graphs(
        {
            "payments": table(spark, "payments", {}),
            "counterparties": table(spark, "counterparties"),
        }
    )
    assert sorted(values(questions.count_entities(graphs | {"pets": pets}))) == [
        ("pets", "Dog", 2, 4),
        ("pets", "Guard", 1, 3),
        ("transactions", "Transaction", 1, 9),
    ]
