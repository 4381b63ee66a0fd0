import gzip
import json
import re
from decimal import Decimal
from pathlib import Path

import pytest

from clearloom.clock import DAY
from clearloom.functions.identity import IriScheme
from clearloom.operators.patterns import (
    TripleTable,
    Var,
    subject_patterns,
    match_patterns,
)
from clearloom.plans.churn import jobs as churn
from clearloom.plans.churn import signals
from clearloom.plans.graph import entities, jobs, ontology
from clearloom.plans.graph.mappings import TRANSACTIONS, map_graphs
from clearloom.plans.graph.store import TRIPLE_SCHEMA, TripleStore
from clearloom.sources.schemas import RELATIONAL_SCHEMAS
from clearloom.sources.tables import read_named_tables, create_small_table
from clearloom.sources.versioned import VersionedTable
from tests.awkward import TICK
from tests.comparison import assert_matches_spec
from tests.plan_text import get_executed_plan
from tests.rows import NOW, at, table, values, write_tables

# These two customers collide on the same eight-digit IRI.
TWIN = ("c45625@example.com", "kyc_45625")
OTHER_TWIN = ("c76931@example.com", "kyc_76931")

GRAPH_QUERY_JOBS = [
    jobs.customer_overview,
    jobs.account_payment_paths,
    jobs.graph_recent_payments,
    jobs.repeat_failures,
    jobs.risk_watchlist,
    jobs.compliance_violations,
    jobs.ontology_conformance,
    jobs.graph_link_audit,
    jobs.counterparty_directory,
    churn.churn_summary,
    churn.churn_candidates,
    churn.churn_with_escalations,
    churn.churn_tiers,
    churn.inferred_customer_signals,
]


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    store = TripleStore(spark, str(tmp_path_factory.mktemp("store")))
    store.insert(map_graphs(read_named_tables(spark, awkward_dir, *RELATIONAL_SCHEMAS)))
    return store


def test_triple_count_per_fully_populated_row(spark):
    profile = {
        "last_review_date": at("2026-01-01"),
        "next_review_date": at("2027-01-01"),
        "review_notes": "",
    }
    profile |= {"kyc_status": "VERIFIED", "fraud_flags_count": 0}
    tables = {name: table(spark, name, {}) for name in RELATIONAL_SCHEMAS}
    tables["customers"] = table(spark, "customers", {"customer_id": "cus_1"})
    tables["risk_profiles"] = table(spark, "risk_profiles", profile)
    subjects = [
        subject
        for graph in map_graphs(tables).values()
        for subject in values(graph.triples(), "subject")
    ]
    entity_types = [re.search(r"([\w-]+)#", subject)[1] for subject in subjects]
    expected = {
        "customer": 6,
        "account": 8,
        "transaction": 9,
        "counterparty": 6,
        "risk-profile": 13,
        "ticket": 7,
    }
    assert {
        entity_type: entity_types.count(entity_type) for entity_type in entity_types
    } == expected


def test_patterns_match_constant_and_multivalued_properties(spark):
    graphs = map_graphs(
        {
            "customers": table(
                spark, "customers", {"customer_name": "A"}, {"customer_name": "B"}
            )
        }
    )
    person = (graphs["accounts"], Var("person"))
    matches_df = match_patterns(
        *subject_patterns(
            *person, "Customer", customerName=Var("name"), sourceSystem=Var("source")
        ),
        *subject_patterns(*person, customerName=Var("other")),
    )
    assert sorted(values(matches_df, "name", "other", "source")) == [
        (a, b, "accounts") for a in "AB" for b in "AB"
    ]
    assert match_patterns(
        *subject_patterns(*person, "Account", customerName=Var("name"))
    ).isEmpty()
    assert "Join" not in get_executed_plan(
        match_patterns(*subject_patterns(*person, "Customer", customerName=Var("name")))
    )


def test_republishing_inserts_only_new_triples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, payments=[{"transaction_id": "a"}], counterparties=[]
    )
    settings = {
        "store": str(tmp_path / "store"),
        "scheme": IriScheme("https://bank.test"),
        "as_of": at("2030-01-01"),
    }
    assert [
        jobs.transactions_graph(spark, data_dir, **settings).count() for _ in range(2)
    ] == [9, 9]
    write_tables(tmp_path, payments=[{"transaction_id": "A", "status": "failed"}])
    stored = values(
        jobs.transactions_graph(spark, data_dir, **settings), "subject", "object"
    )
    assert len(stored) == 11
    assert {
        ("https://bank.test/transaction#a", obj)
        for obj in ("A", "failed", "2030-01-01T00:00:00")
    } < set(stored)


def test_orphan_account_is_quarantined_despite_customer_iri_collision(spark, tmp_path):
    orphan = {
        "account_id": "acc_orphan",
        "customer_email": OTHER_TWIN[0],
        "customer_kyc_id": OTHER_TWIN[1],
    }
    data_dir = write_tables(
        tmp_path,
        customers=[{"email": TWIN[0], "kyc_id": TWIN[1]}],
        customer_accounts=[orphan],
    )
    store_path = str(tmp_path / "store")
    with pytest.raises(ValueError, match="acc_orphan.* unknown customer"):
        jobs.accounts_graph(spark, data_dir, store_path, strict=True)
    assert not Path(store_path, "accounts").exists()
    assert jobs.accounts_graph(spark, data_dir, store_path).count() == 6
    assert values(
        VersionedTable(spark, f"{store_path}/orphan_accounts").read(), "account_id"
    ) == ["acc_orphan"]


def test_predicate_lookup_uses_partition_pruning(store):
    assert re.search(
        r"PartitionFilters: \[.*predicate",
        get_executed_plan(store.graph("accounts").triples("customerName")),
    )


def test_churn_report_reads_three_graph_locations_and_writes_json(
    spark, awkward_dir, store, tmp_path
):
    locations = [
        store.location(name) for name in ("accounts", "transactions", "risk_compliance")
    ]
    report_df = churn.churn_risk_report(
        spark, "unused", *locations, target=str(tmp_path)
    )
    assert assert_matches_spec(churn.churn_risk_report, report_df, awkward_dir) == 50
    (report_file,) = tmp_path.glob("churn_risk_report/*/*.json")
    scores = [
        json.loads(line)["risk_score"] for line in report_file.read_bytes().splitlines()
    ]
    assert len(scores) == 50 and scores == sorted(scores, reverse=True)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        churn.churn_risk_report(
            spark, "unused", *locations[:2], store.location("nowhere")
        )


def test_churn_action_thresholds_are_exclusive(spark, tmp_path):
    profiles = [{"risk_score": score} for score in ("0.8", "0.85", "0.95", "0.9501")]
    data_dir = write_tables(
        tmp_path,
        customers=[{}],
        payments=[{"status": "failed"}],
        risk_profiles=profiles,
    )
    assert values(
        churn.churn_risk_report(spark, data_dir), "risk_score", "recommended_action"
    ) == [
        (Decimal("0.9501"), "IMMEDIATE_OUTREACH"),
        (Decimal("0.95"), "ESCALATE_TO_RETENTION"),
        (Decimal("0.85"), "MONITOR"),
    ]


def test_detects_each_ontology_violation_type(spark, tmp_path):
    rows = [
        ("g1", "ada", "rdf:type", "Person", "@id"),
        ("g2", "ada", "age", "36", "xsd:integer"),
        ("g2", "ada", "knows", "ada", "@id"),
        ("g2", "ada", "age", "old", "xsd:string"),
        ("g2", "ada", "age", "ada", "@id"),
        ("g2", "ada", "knows", "ada", "xsd:string"),
        ("g2", "rock", "knows", "stone", "@id"),
        ("g2", "ada", "likes", "tea", "xsd:string"),
    ]
    ontology_path = tmp_path / "ontology.csv"
    ontology_path.write_text(
        "predicate,domain,range\nrdf:type,,\nage,Person,xsd:integer\nknows,Person,Person\n"
    )
    triples_df = create_small_table(spark, rows, TRIPLE_SCHEMA.toDDL())
    violations_df = ontology.find_ontology_violations(
        triples_df,
        triples_df.filter("predicate = 'rdf:type'"),
        ontology.read_declarations(spark, str(ontology_path)),
    )
    assert sorted(values(violations_df, "predicate", "object", "violation")) == [
        ("age", "ada", "range"),
        ("age", "old", "range"),
        ("knows", "ada", "range"),
        ("knows", "stone", "domain"),
        ("knows", "stone", "range"),
        ("likes", "tea", "undeclared"),
    ]


def read_gzip_lines(file):
    return gzip.decompress(file.read_bytes()).decode().split("\n")[:-1]


def read_turtle_as_n_triples(file):
    """Expand the prefixed names in one Turtle file, using only the prefixes that this file declares."""
    prefixes = {}
    for line in read_gzip_lines(file):
        if prefix_match := re.fullmatch(r"@prefix (\w*): <(.*)> \.", line):
            prefixes[prefix_match[1]] = prefix_match[2]
        else:
            token_regex = r'<[^>]*>|"(?:[^"\\]|\\.)*"|(\w*):(\w+)'
            yield re.sub(
                token_regex,
                lambda token: (
                    f"<{prefixes[token[1]]}{token[2]}>" if token[2] else token[0]
                ),
                line,
            )


def test_turtle_export_matches_n_triples_and_rerun_overwrites(
    spark, awkward_dir, empty_dir, tmp_path
):
    lines = values(jobs.graph_export(spark, awkward_dir, str(tmp_path)))
    turtle_files = list(tmp_path.glob("turtle/*/*/part-*"))
    assert len(turtle_files) > 3
    expanded_turtle = sorted(
        (file.parts[-3], line)
        for file in turtle_files
        for line in read_turtle_as_n_triples(file)
    )
    n_triples = sorted(
        (file.parts[-3], line)
        for file in tmp_path.glob("n_triples/*/*/part-*")
        for line in read_gzip_lines(file)
    )
    assert expanded_turtle == n_triples
    assert sorted(lines) == sorted(set(n_triples))
    assert jobs.graph_export(spark, empty_dir, str(tmp_path)).count() == 0


def test_export_compression_reduces_size_and_preserves_content(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(jobs.CORE_TABLES, []) | {"payments": [{}] * 200}
    )
    lines = values(jobs.graph_export(spark, data_dir, str(tmp_path / "packed")), "line")
    assert len(lines) == 200 * 9
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("packed/*/*/*/part-*"))
        < sum(map(len, lines)) / 5
    )
    jobs.graph_export(spark, data_dir, str(tmp_path / "plain"), compression="none")
    for pattern in ("n_triples/*/*/part-*", "turtle/*/*/part-*"):
        uncompressed = {
            line
            for file in tmp_path.glob(f"plain/{pattern}")
            for line in file.read_text().splitlines()
        }
        assert len(uncompressed) >= len(lines)
        assert {
            line
            for file in tmp_path.glob(f"packed/{pattern}")
            for line in read_gzip_lines(file)
        } == uncompressed


@pytest.mark.parametrize("held", ["gathered", "joined", "as triples"])
def test_time_filter_applies_per_value_not_per_source_row(spark, monkeypatch, held):
    if held == "joined":
        monkeypatch.setattr(entities, "MAX_COMBINATIONS", 1)
    rows = [
        ("old", "failed", NOW - TICK),
        ("new", "failed", NOW),
        ("twice", "failed", NOW - DAY),
        ("TWICE", "executed", NOW + DAY),
    ]
    payments = (
        dict(zip(("transaction_id", "status", "transaction_date"), row)) for row in rows
    )
    graph = map_graphs({"payments": table(spark, "payments", *payments)})[TRANSACTIONS]
    graph = TripleTable(graph.triples()) if held == "as triples" else graph

    def find_failed_payments(optional):
        date_var = Var("paid_at", "timestamp", optional, since=NOW)
        matches_df = match_patterns(
            *subject_patterns(
                graph,
                Var("payment"),
                transactionStatus="failed",
                transactionDate=date_var,
            )
        )
        return sorted(
            (payment_iri.rpartition("#")[2], paid_at)
            for payment_iri, paid_at in values(matches_df)
        )

    assert find_failed_payments(optional=False) == [("new", NOW), ("twice", NOW + DAY)]
    assert find_failed_payments(optional=True) == [
        ("new", NOW),
        ("old", None),
        ("twice", NOW + DAY),
    ]


def test_recent_failure_filters_are_pushed_down_to_scan(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    graphs = map_graphs(
        read_named_tables(spark, write_tables(tmp_path, payments=[{}]), "payments")
    )
    plan = get_executed_plan(signals.failures(graphs, since=NOW))
    assert (
        "GreaterThanOrEqual(transaction_date" in plan
        and "EqualTo(status,failed)" in plan
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
