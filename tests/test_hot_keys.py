"""Test that jobs return exact results on skewed data without collecting large groups."""

from itertools import product

import pytest

from clearloom.clock import MINUTE
from clearloom.plans.graph import jobs as graph
from clearloom.plans.graph.entities import MAX_COMBINATIONS
from clearloom.streaming.live.jobs import velocity_alerts_stream
from tests.comparison import assert_matches_spec
from tests.plan_text import get_executed_plan
from tests.rows import NOW, values, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write skewed tables where a payment ID and a profile ID each have more than MAX_COMBINATIONS whitespace variants."""
    ids = [
        " " * leading + "hot" + " " * trailing
        for leading, trailing in product(range(33), repeat=2)
    ]
    assert len(ids) > MAX_COMBINATIONS
    ids += ["pair", "PAIR", "alone"]
    payments = [
        {"transaction_id": txn_id, "status": "failed", "amount": index % 3}
        for index, txn_id in enumerate(ids)
    ]
    profiles = [
        {
            "risk_id": risk_id,
            "compliance_status": "SUSPENDED",
            "review_notes": f"note {index}" if index % 4 else None,
        }
        for index, risk_id in enumerate(ids)
    ]
    master_tables = {"customers": [{}], "counterparties": [{"counterparty_id": "cp_1"}]}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        payments=payments,
        risk_profiles=profiles,
        **master_tables,
    )


@pytest.mark.parametrize(
    "job",
    [graph.graph_recent_payments, graph.repeat_failures, graph.compliance_violations],
)
def test_skewed_subject_uses_join_instead_of_collect_set(
    spark, crowded_dir, run_ahead, job
):
    def check_result_and_plan(job):
        result_df = job(spark, crowded_dir)
        assert assert_matches_spec(job, result_df, crowded_dir) > 0
        assert "collect_set" not in get_executed_plan(result_df)

    run_ahead(check_result_and_plan, job)


def test_skewed_counterparty_is_counted_once_across_restarts(
    spark, tmp_path, stream_options
):
    for run, other_counterparty_id in enumerate(["cp_2", "CP_2"]):
        payments = [{"transaction_id": f"{run}_{index}"} for index in range(1024)]
        payments.append(
            {"transaction_id": f"{run}_other", "counterparty_id": other_counterparty_id}
        )
        alerts_df = velocity_alerts_stream(
            spark, write_tables(tmp_path, payments=payments), stream_options
        )
    assert values(alerts_df, "transactions_per_hour", "unique_counterparties") == [
        (2050, 3)
    ]


def test_recent_payments_avoids_cartesian_explosion_on_hot_key(spark, tmp_path):
    id_variants = (
        " " * leading + "hot" + " " * trailing
        for leading, trailing in product(range(32), repeat=2)
    )
    payments = [
        {
            "transaction_id": txn_id,
            "amount": index,
            "status": f"{index:04}",
            "transaction_date": NOW - index * MINUTE,
        }
        for index, txn_id in enumerate(id_variants)
    ]
    recent_df = graph.graph_recent_payments(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert sorted(values(recent_df, "transaction_date", "status", "amount")) == [
        (NOW, "0000", n) for n in range(20)
    ]
