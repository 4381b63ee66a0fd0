"""Test that publishing to the triple store limits task size and deduplicates triples."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest
from clearloom.plans.graph import store as storage
from clearloom.plans.graph.mappings import TRANSACTIONS, map_graphs
from clearloom.sources.tables import read_named_tables
from clearloom.sources.versioned import VersionedTable
from tests.plan_text import get_executed_plan
from tests.rows import table, values, write_tables

TASK_SIZE = 200

PAYMENTS = {
    "many subjects": [{"transaction_id": f"pay_{i}"} for i in range(300)]
    + [{"transaction_id": "PAY_1"}],
    "one crowded subject": [
        {"transaction_id": "pay_1", "amount": i} for i in range(600)
    ],
}


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(storage, "TRIPLES_PER_TASK", TASK_SIZE)


def count_triples_per_write_task(directory):
    counts = Counter()
    for file in Path(directory).rglob("part-*.parquet"):
        counts[
            file.parts[-3], file.name.split("-")[1]
        ] += pyarrow.parquet.read_metadata(file).num_rows
    return counts.values()


@pytest.mark.parametrize("unions_keep_partitions", ["true", "false"])
@pytest.mark.parametrize("payments", PAYMENTS)
def test_insert_adds_only_new_triples(
    spark, tmp_path, small_tasks, configure, payments, unions_keep_partitions
):
    configure({"spark.sql.unionOutputPartitioning": unions_keep_partitions})
    store = storage.TripleStore(spark, str(tmp_path))
    existing_triples = set()
    for rows in (
        PAYMENTS[payments][:200],
        PAYMENTS[payments][100:],
        PAYMENTS[payments],
    ):
        tables = {
            "payments": table(spark, "payments", *rows),
            "counterparties": table(spark, "counterparties", {}),
        }
        graphs = map_graphs(tables)
        incoming_triples = set(values(graphs[TRANSACTIONS].triples()))
        assert sorted(values(store.insert(graphs))) == sorted(
            incoming_triples - existing_triples
        )
        existing_triples |= incoming_triples
    assert sorted(values(store.graph(TRANSACTIONS).triples())) == sorted(
        existing_triples
    )


def test_republishing_shuffles_source_rows_and_stored_triples_once_each_by_subject(
    spark, tmp_path, small_tasks, monkeypatch
):
    store = storage.TripleStore(spark, str(tmp_path))
    graphs = map_graphs({"payments": table(spark, "payments", *[{}] * 100)})
    store.insert(graphs)
    monkeypatch.setattr(VersionedTable, "append", lambda _, df: df)
    plan = get_executed_plan(store.insert(graphs))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(subject#\d+, \d+\)", plan))
        == plan.count("Exchange")
        == 2
    )
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_growth_report_scans_each_graph_once_across_runs(spark, tmp_path, small_tasks):
    edge_cases = [
        {"transaction_id": None},
        {"transaction_id": "", "status": None},
        *[{"transaction_id": " Pay_1"}] * 2,
    ]
    all_payments = PAYMENTS["many subjects"] + edge_cases
    store = storage.TripleStore(spark, str(tmp_path / "100% of graphs"))
    inserted_by_run = {}
    for run, rows in {
        "empty": [],
        "odd": edge_cases,
        "full": all_payments,
        "repeated": all_payments,
    }.items():
        profiles_df = table(spark, "risk_profiles", *[{}] * len(rows[:5]))
        graphs = map_graphs(
            {"payments": table(spark, "payments", *rows), "risk_profiles": profiles_df}
        )
        inserted_by_run[run] = store.insert(graphs)
    run_counts = [
        Counter(values(triples_df, "graph", "predicate"))
        for triples_df in inserted_by_run.values()
    ]
    totals = Counter(
        key
        for graph in graphs.values()
        for key in values(graph.triples(), "graph", "predicate")
    )
    growth_df = store.growth(inserted_by_run, graphs)
    assert get_executed_plan(growth_df).count("FileScan") == len(graphs)
    assert sorted(values(growth_df)) == sorted(
        (*key, *(run[key] for run in run_counts), totals[key]) for key in totals
    )


def test_growth_report_is_empty_for_empty_store(spark, tmp_path):
    store = storage.TripleStore(spark, str(tmp_path))
    graphs = map_graphs({"payments": table(spark, "payments")})
    assert store.growth(
        {run: store.insert(graphs) for run in ("first", "second")}, graphs
    ).isEmpty()


def test_partition_sizing_uses_all_stored_triples_and_recounts_only_external_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "TRIPLES_PER_TASK", 18)
    store, other_store = (storage.TripleStore(spark, str(tmp_path)) for _ in range(2))
    small, medium, large = (
        map_graphs({"payments": table(spark, "payments", *[{}] * size)})
        for size in (10, 30, 70)
    )
    for writer, graphs in ((store, small), (other_store, medium), (store, large)):
        inserted_df = writer.insert(graphs)
    counts = []
    original_count = type(inserted_df).count
    monkeypatch.setattr(
        type(inserted_df),
        "count",
        lambda df: counts.append(original_count(df)) or counts[-1],
    )
    monkeypatch.setattr(VersionedTable, "append", lambda _, df: df)
    plan = get_executed_plan(store.insert(small))
    assert counts == [20 * 9]
    assert (
        int(re.search(r"hashpartitioning\(subject#\d+, (\d+)\)", plan)[1])
        >= (10 + 70) * 9 / 18
    )


def test_republishing_scans_each_table_once_and_deduplicates(
    spark, tmp_path, small_tasks, monkeypatch
):
    payments = [
        *[{"transaction_id": "pay", "status": None}] * 2,
        {"transaction_id": "PAY "},
        {"transaction_id": None},
    ]
    payees = [
        *[{"counterparty_id": "", "counterparty_name": None}] * 2,
        {"counterparty_id": None},
        {},
    ]
    data_dir = write_tables(tmp_path, payments=payments, counterparties=payees)
    tables = read_named_tables(spark, data_dir, "payments", "counterparties")
    store = storage.TripleStore(spark, str(tmp_path / "store"))
    graphs = map_graphs(tables)
    store.insert(map_graphs({"payments": tables["payments"].limit(0)}))
    assert sorted(values(store.insert(graphs))) == sorted(
        values(graphs[TRANSACTIONS].triples())
    )
    monkeypatch.setattr(VersionedTable, "append", lambda _, df: df)
    plan = get_executed_plan(store.insert(graphs))
    assert plan.count("FileScan") == plan.count("Exchange") == len(tables) + 1
