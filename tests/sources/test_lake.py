"""Tests that a period's bookings are the same whether or not their IDs fit within the broadcast threshold."""

import pytest

from clearloom.clock import DAY, HOUR
from clearloom.operators import joins
from clearloom.sources.lake import Bookings
from clearloom.sources.tables import read_table
from tests.plan_text import get_executed_plan
from tests.rows import NOW, values, write_tables


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    recent, old = NOW - HOUR, NOW - 9 * DAY
    records = [
        ("untouched", old, old, False),
        ("moved_in", old, old, False),
        ("stays", recent, recent, False),
        ("moved_out", recent, recent, False),
        ("moved_out", old, recent, False),
        ("deleted", recent, recent, False),
        ("deleted", recent, NOW, True),
        ("moved_in", recent, NOW, False),
    ]
    columns = "transaction_id", "booking_timestamp", "ingest_timestamp", "is_deleted"
    rows = [
        dict(zip(columns, record), record_id=record_id)
        for record_id, record in enumerate(records)
    ]
    return read_table(
        spark,
        write_tables(tmp_path_factory.mktemp("lake"), raw_transactions=rows),
        "raw_transactions",
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_corrections_move_bookings_into_and_out_of_period(
    versions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    bookings_df = Bookings(versions, NOW - DAY).transactions()
    assert sorted(values(bookings_df, "transaction_id")) == ["moved_in", "stays"]
    plan = get_executed_plan(bookings_df)
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)
    assert "Subquery" not in plan


def test_period_without_bookings_returns_no_rows(versions):
    assert Bookings(versions, NOW + DAY).transactions().isEmpty()
