import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clearloom.clock import DAY, HOUR
from clearloom.plans.accounts.jobs import account_velocity
from clearloom.plans.scores.jobs import fraud_decisions
from clearloom.sources import topics
from clearloom.sources.tables import read_table
from clearloom.sources.versioned import VersionedTable
from clearloom.streaming.ingest import feeds
from clearloom.streaming.ingest import jobs as ingest
from clearloom.streaming.live import jobs as live
from clearloom.streaming.runner import StreamOptions
from tests.plan_text import get_executed_plan
from tests.rows import NOW, make_topic_message, values, write_tables


@pytest.mark.parametrize(
    ("feed", "folders", "own_reasons"),
    [
        (feeds.TRANSACTIONS, "booking_day=*", set()),
        (feeds.FX_RATES, "tick_day=*/tick_hour=*", set()),
        (feeds.BOND_PRICES, "price_day=*", {"valid_yield"}),
        (
            feeds.KYC_VERDICTS,
            "published_month=2026-05-01",
            {"approved_date_before_expiry"},
        ),
    ],
    ids=["transactions", "rates", "bonds", "verdicts"],
)
def test_every_message_is_ingested_or_dead_lettered(
    spark, awkward_dir, stream_options, feed, folders, own_reasons
):
    feeds.run_feed(spark, feed, awkward_dir, stream_options)
    table_name = feed.destinations[0].table
    ingested_df, dead_letter_df = (
        spark.table(f"{stream_options.namespace_prefix}{table_name}{suffix}")
        for suffix in ("", "_dead_letters")
    )
    published_df = read_table(spark, awkward_dir, "topic_messages").filter(
        f"topic = '{feed.topic.name}'"
    )
    written_offsets = values(ingested_df, "message_offset") + values(
        dead_letter_df, "message_offset"
    )
    assert sorted(written_offsets) == values(published_df, "message_offset")
    assert set(values(dead_letter_df, "message_offset", "payload")) < set(
        values(published_df, "message_offset", "payload")
    )
    assert set(values(dead_letter_df, "reason")) > own_reasons
    assert list(
        Path(stream_options.target, *table_name.split(".")).glob(f"{folders}/*.parquet")
    )


def test_ingest_uses_configured_format_and_adds_ingest_timestamp(
    spark, tmp_path, stream_options
):
    source = write_tables(
        tmp_path, topic_messages=[make_topic_message(topics.TRANSACTIONS)]
    )
    start_time = time.time()
    ingested_df = ingest.ingest_transactions(
        spark, source, replace(stream_options, table_format="orc")
    )
    assert (
        start_time - 1
        <= values(ingested_df, "ingest_timestamp")[0].timestamp()
        <= time.time()
    )
    assert list(Path(stream_options.target).rglob("*.orc"))


def test_upsert_updates_catalog_table_when_row_changes_partition(
    spark, tmp_path, stream_options
):
    for offset, status in enumerate(["PENDING", "CLEARED"]):
        message = make_topic_message(
            topics.SETTLEMENTS, status=status, booking_timestamp=offset * 86_400_000
        )
        source = write_tables(
            tmp_path, topic_messages=[message | {"message_offset": offset}]
        )
        ingest.ingest_settlement_status(spark, source, stream_options)
        current_df = spark.table(
            f"{stream_options.namespace_prefix}transactions.settlement_status"
        )
        assert values(current_df, "status") == [status]
        assert "PartitionFilters: [isnotnull(booking_day" in get_executed_plan(
            current_df.filter("booking_day = '1970-01-02'")
        )


def test_commits_are_recorded_and_idle_restart_writes_nothing(
    spark, tmp_path, stream_options
):
    for offsets in ([0, 1, 2], [3, 5]):
        messages = [
            make_topic_message(topics.MERCHANTS) | {"message_offset": offset}
            for offset in offsets
        ]
        ingest.land_all_topics(
            spark, write_tables(tmp_path, topic_messages=messages), stream_options
        )
    paths_before_restart = set(Path(stream_options.target, "platform").rglob("*"))
    ledger_df = ingest.land_all_topics(spark, str(tmp_path), stream_options)
    assert (
        set(Path(stream_options.target, "platform").rglob("*")) == paths_before_restart
    )
    assert values(ledger_df, "landed_count", "missing_offsets") == [(5, 1)]
    commits_df = (
        VersionedTable(spark, f"{stream_options.target}/platform/commits")
        .read()
        .orderBy("committed_at")
    )
    assert values(commits_df, "first_offset", "last_offset", "record_count") == [
        (0, 2, 3),
        (3, 5, 2),
    ]
    assert not any(
        commit_id.startswith("None") for commit_id in values(commits_df, "commit_id")
    )


def test_failure_is_logged_and_raised_and_stops_all_queries(spark, tmp_path, caplog):
    # Write a deliberately corrupt file to make the query fail.
    (tmp_path / "topic_messages.parquet").write_text("this is not Parquet")
    with caplog.at_level(logging.ERROR), pytest.raises(StreamingQueryException):
        ingest.ingest_accounts(spark, str(tmp_path))
    assert "ingest-accounts-raw failed" in caplog.text
    assert not spark.streams.active


@contextmanager
def left_running(spark, job, source, options):
    """Run a streaming job in the background until the context exits, yielding a function that polls for a condition."""

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline and not future.done(), future
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source, replace(options, keep_running=True))
        try:
            yield wait_until
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_long_running_job_processes_new_files_until_stopped(
    spark, tmp_path, stream_options
):
    bars_table = VersionedTable(
        spark, f"{stream_options.target}/market_data/hourly_bars"
    )
    source = write_tables(tmp_path, fx_rates=[{"rate": 1.0}])
    with left_running(spark, live.fx_bars_stream, source, stream_options) as wait_until:
        wait_until(bars_table.versions)
        write_tables(tmp_path, fx_rates=[{"record_id": 2, "rate": 2.0}])
        wait_until(
            lambda: (1.0, 2.0) in values(bars_table.read(), "open_rate", "close_rate")
        )


def test_long_running_join_matches_messages_arriving_a_month_late(
    spark, tmp_path, stream_options
):
    backdated_fields = {"published_at": NOW - 30 * DAY}
    scores = [
        make_topic_message(topics.RISK_SCORES, risk_level="CRITICAL")
        | backdated_fields,
        make_topic_message(topics.RISK_SCORES),
    ]
    source = write_tables(tmp_path, topic_messages=scores)
    assert live.fraud_decisions_stream(spark, source, stream_options).isEmpty()
    decisions_table = f"{stream_options.namespace_prefix}risk_compliance.decisions"
    write_tables(
        tmp_path,
        topic_messages=[make_topic_message(topics.TRANSACTIONS) | backdated_fields],
    )
    with left_running(
        spark, live.fraud_decisions_stream, source, stream_options
    ) as wait_until:
        wait_until(lambda: any(query.lastProgress for query in spark.streams.active))
        assert [
            query.lastProgress.stateOperators for query in spark.streams.active
        ] == [[]]
    assert values(spark.table(decisions_table), "decision") == ["BLOCK"]


def test_velocity_alerts_are_stateless_and_read_only_affected_partitions(
    spark, tmp_path, stream_options
):
    def run_batch(*ages_in_days):
        payments = [
            {"transaction_id": uuid.uuid4().hex, "transaction_date": NOW - age * DAY}
            for age in ages_in_days
        ]
        return live.velocity_alerts_stream(
            spark, write_tables(tmp_path, payments=payments), stream_options
        )

    run_batch(30, 30, 30, 0)
    # Deliberately corrupt the latest day partition so that any batch reading it fails.
    max(
        Path(stream_options.target).glob("*/velocity_alerts_events/*/*.parquet")
    ).write_text("this is not Parquet")
    assert values(run_batch(30), "transaction_hour", "transactions_per_hour") == [
        (NOW - 30 * DAY, 4)
    ]
    assert not list(Path(stream_options.target).glob("_checkpoints/*/*/state/*"))


def test_change_stream_deduplicates_and_orders_late_events(
    spark, tmp_path, stream_options
):
    for run, batch in enumerate([[(10, 2), (99, 1)], [(10, 0), (7, 30)]]):
        messages = [
            make_topic_message(topics.TRANSACTIONS, amount=amount)
            | {"published_at": NOW - age * DAY, "partition_id": run}
            for amount, age in batch
        ]
        source = write_tables(tmp_path, topic_messages=messages)
        changes_df = live.transaction_changes_stream(spark, source, stream_options)
    assert values(changes_df.orderBy("published_at"), "amount") == [7, 10, 99]


def test_recovers_from_crash_between_table_writes_without_rereading_topic(
    spark, tmp_path, stream_options, monkeypatch
):
    source = write_tables(
        tmp_path,
        topic_messages=[make_topic_message(topics.ACCOUNTS, balance=n) for n in (1, 2)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            feeds,
            "ACCOUNTS",
            replace(feeds.ACCOUNTS, destinations=feeds.ACCOUNTS.destinations[:1]),
        )
        ingest.ingest_accounts(spark, source, stream_options)
    # Deliberately corrupt the source file: the second table must load without rereading the topic.
    next(tmp_path.glob("topic_messages.parquet/*.parquet")).write_text(
        "this is not Parquet"
    )
    assert sorted(
        values(ingest.ingest_accounts(spark, source, stream_options), "balance")
    ) == [1, 2]


def test_drops_only_events_older_than_state_horizon(spark, tmp_path, stream_options):
    options = replace(stream_options, state_horizon=HOUR)
    for ages in ([0 * HOUR], [HOUR, DAY]):
        quotes = [
            {"tick_time": NOW - age, "ingest_timestamp": NOW - age} for age in ages
        ]
        bars_df = live.fx_bars_stream(
            spark, write_tables(tmp_path, fx_rates=quotes), options
        )
    assert sorted(values(bars_df, "bar_start")) == [NOW - HOUR, NOW]


@pytest.mark.parametrize(
    ("moved", "complaint"),
    [("target", "already stored"), ("checkpoint", "another checkpoint")],
)
def test_rejects_restart_that_would_lose_messages(
    spark, tmp_path, stream_options, moved, complaint
):
    source = write_tables(
        tmp_path, topic_messages=[make_topic_message(topics.MERCHANTS)]
    )
    first_run_df = ingest.ingest_merchants(spark, source, stream_options)
    with pytest.raises(ValueError, match=complaint):
        ingest.ingest_merchants(
            spark,
            source,
            replace(stream_options, **{moved: str(tmp_path / "elsewhere")}),
        )
    assert first_run_df.count() == 1


def test_rejects_checkpoint_without_target():
    with pytest.raises(ValueError, match="target"):
        StreamOptions(checkpoint="somewhere")


def test_reports_and_streams_read_ingested_tables(spark, tmp_path, stream_options):
    now_ms = int(NOW.timestamp() * 1000)
    messages = [
        make_topic_message(topics.TRANSACTIONS, amount=10, booking_timestamp=now_ms),
        make_topic_message(topics.TRANSACTIONS, amount=25, booking_timestamp=now_ms),
        make_topic_message(topics.ACCOUNTS, status="ACTIVE", balance=70),
        make_topic_message(
            topics.RISK_SCORES, risk_level="CRITICAL", evaluated_at=now_ms
        ),
    ]
    source = write_tables(tmp_path, topic_messages=messages)
    catalog_uri = f"catalog://{stream_options.namespace_prefix}"
    for job in (
        ingest.ingest_transactions,
        ingest.ingest_accounts,
        ingest.ingest_risk_scores,
    ):
        job(spark, source, stream_options)
    for data_dir in (catalog_uri, stream_options.target):
        assert values(fraud_decisions(spark, data_dir), "amount", "decision") == [
            (25, "BLOCK")
        ]
        assert values(
            account_velocity(spark, data_dir), "balance", "total_spent_7d"
        ) == [(70, 25)]
    assert sorted(
        values(live.masked_transaction_feed(spark, catalog_uri), "amount")
    ) == [10, 25]
