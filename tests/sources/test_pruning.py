"""Tests that reports on recent events prune older date partitions."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clearloom.clock import DAY, HOUR, SECOND, start_of_day
from clearloom.plans.market import jobs as market
from clearloom.plans.scores import jobs as scores
from clearloom.sources import topics
from clearloom.sources.tables import read_table, create_small_table
from clearloom.sources.warehouse import PartitionLayout
from clearloom.streaming.ingest import jobs as ingest
from tests.rows import NOW, at, make_topic_message, values, write_tables


@pytest.mark.parametrize("grain", ["year", "month", "day", "hour"])
def test_pruning_returns_only_rows_at_or_after_start(spark, grain):
    start = at("2025-12-31T23:30")
    layout = PartitionLayout("time", {"period": grain})
    timestamps = [
        start + offset for offset in (-400 * DAY, -SECOND, 0 * SECOND, HOUR, 40 * DAY)
    ]
    df = layout.with_partition_columns(
        create_small_table(spark, zip(timestamps), "time timestamp")
    )
    assert sorted(values(layout.since(df, start), "time")) == timestamps[2:]


def test_recent_reports_prune_old_partitions(spark, tmp_path, stream_options):
    days = (at("2019-01-01"), at("2020-01-01"), NOW - DAY, start_of_day(NOW))
    epoch_millis = [int(day.timestamp() * 1000) for day in days]
    messages = [
        make_topic_message(topics.FX_RATES, timestamp=millis) for millis in epoch_millis
    ]
    messages += [
        make_topic_message(topics.RISK_SCORES, evaluated_at=millis)
        for millis in epoch_millis
    ]
    source_dir = write_tables(tmp_path, topic_messages=messages)
    for job in (ingest.ingest_fx_rates, ingest.ingest_risk_scores):
        job(spark, source_dir, stream_options)
    # Deliberately corrupt these synthetic test files so that any job that reads one fails. Leave the earliest
    # partition intact, because Spark infers a directory's schema from the footer of its first file.
    for old_file in Path(stream_options.target).glob(
        "*/*/*_day=2020-01-01/**/*.parquet"
    ):
        old_file.write_text("this is not Parquet")

    for lake in (f"catalog://{stream_options.namespace_prefix}", stream_options.target):
        assert values(market.fx_volatility(spark, lake), "avg_rate") == [0.5]
        assert values(market.fx_large_moves(spark, lake)) == []
        assert values(scores.daily_risk_summary(spark, lake), "total_transactions") == [
            1
        ]
        assert values(scores.score_distribution(spark, lake), "score_count") == [1]
        with pytest.raises((PySparkException, Py4JJavaError), match="2020-01-01"):
            market.fx_hourly_bars(spark, lake).count()


def test_rejects_time_filter_on_unresolved_transaction_versions(spark, awkward_dir):
    with pytest.raises(ValueError, match="event time"):
        read_table(spark, awkward_dir, "raw_transactions", since=NOW)
