from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, stddev

from clearloom.clock import MINUTE
from clearloom.operators.episodes import find_sustained_breaches
from clearloom.operators.timeline import (
    SLICE_ROWS_SETTING,
    with_next_event_time,
    with_window_columns,
)
from clearloom.sources.tables import create_small_table
from clearloom.sources.workspace import materialize
from tests.plan_text import get_executed_plan
from tests.rows import NOW, at, values

SCHEMA = "id int, key string, time int, value int"


@pytest.fixture(
    params=[3, 50, 10_000], ids=["tiny slices", "a few slices", "no slices"]
)
def slicing(request, configure):
    configure({SLICE_ROWS_SETTING: str(request.param)})


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one null), many tied timestamps and many null values."""
    rng = Random(0)
    keys = ["hot"] * 8 + [None] * 4 + list("abcd")
    return [
        (
            row_id,
            rng.choice(keys),
            rng.choice([50, rng.randrange(100)]),
            rng.choice([None] * 5 + [1, -7]),
        )
        for row_id in range(600)
    ]


def test_tied_rows_have_same_running_sum(spark, slicing, rows):
    def compute_running_sum(key, time):
        frame_values = [
            value
            for _, k, t, value in rows
            if k == key and t <= time and value is not None
        ]
        return sum(frame_values) if frame_values else None

    result_df = with_window_columns(
        create_small_table(spark, rows, SCHEMA),
        ["key"],
        ["time"],
        running={"total": col("value")},
    )
    assert dict(values(result_df, "id", "total")) == {
        row_id: compute_running_sum(key, time) for row_id, key, time, _ in rows
    }


def test_previous_and_overall_values_span_slice_boundaries(spark, slicing, rows):
    expected, last_value = {}, {}
    for row_id, key, _, value in sorted(rows, key=lambda row: (row[2], row[0])):
        expected[row_id] = (last_value.get(key), sum(row[1] == key for row in rows))
        last_value[key] = last_value.get(key) if value is None else value

    result_df = with_window_columns(
        create_small_table(spark, rows, SCHEMA),
        ["key"],
        ["time", "id"],
        previous={"before": col("value")},
        overall={"size": count("*")},
    )
    assert {
        row_id: tuple(actual)
        for row_id, *actual in values(result_df, "id", "before", "size")
    } == expected


def test_per_key_aggregates_add_no_extra_scan(spark, rows):
    materialized_df = materialize(create_small_table(spark, rows, SCHEMA))
    result_df = with_window_columns(
        materialized_df,
        ["key"],
        ["time"],
        running={"place": lit(1)},
        overall={"spread": stddev("value")},
    )
    assert get_executed_plan(result_df).count("FileScan") == 2


def test_unrepresentative_proxy_table_does_not_change_results(spark, rows):
    df = create_small_table(spark, rows, SCHEMA)
    shifted_df = df.withColumn("time", col("time") * 3 - 100)
    results = (
        with_window_columns(
            df, ["key"], ["time"], running={"count": lit(1)}, like=proxy_df
        )
        for proxy_df in (df, shifted_df)
    )
    assert dict(values(next(results), "id", "count")) == dict(
        values(next(results), "id", "count")
    )


def test_results_are_exact_with_many_slices_and_shuffle_partitions(spark, configure):
    configure({SLICE_ROWS_SETTING: "2", "spark.sql.shuffle.partitions": "2000"})
    hot_key_df = spark.range(30_000).withColumn("key", lit("hot"))
    result_df = with_window_columns(
        hot_key_df,
        ["key"],
        ["id"],
        running={"place": lit(1)},
        previous={"before": col("id")},
    )
    assert (
        result_df.filter("place = id + 1 AND before <=> nullif(id - 1, -1)").count()
        == 30_000
    )


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_split_across_partitions(spark, configure, time):
    configure(
        {
            SLICE_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    hot_key_df = spark.range(40_000).selectExpr("id", "'hot' AS key", f"{time} AS time")
    result_df = with_window_columns(
        hot_key_df, ["key"], ["time"], running={"place": lit(1)}
    )
    partition_stats = values(
        result_df.groupBy(spark_partition_id()).agg(count("place"), F.max("place"))
    )
    assert (
        max(max_running_count for _, _, max_running_count in partition_stats) == 40_000
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000 / 3


def test_next_event_is_first_at_or_after_each_row(spark, slicing, rows):
    requests = [
        (row_id, key or "e", NOW + time * MINUTE)
        for row_id, key, time, value in rows
        if value is None
    ]
    events = [(key, NOW + time * MINUTE) for _, key, time, value in rows if value == 1]
    result_df = with_next_event_time(
        create_small_table(spark, requests, "id int, key string, asked timestamp"),
        create_small_table(spark, events, "key string, answered timestamp"),
        ["key"],
        "asked",
        "answered",
    )
    assert dict(values(result_df, "id", "answered")) == {
        row_id: min((t for k, t in events if k == key and t >= time), default=None)
        for row_id, key, time in requests
    }


def test_breach_spans_midnight_and_gaps_but_ends_below_threshold(spark):
    series = {
        "05-01T23:58": 70,
        "05-03T00:01": 90,
        "05-03T00:02": 1,
        "05-03T00:03": 80,
        "05-03T00:07": 80,
    }
    samples = [("a", at(f"2026-{time}"), lag) for time, lag in series.items()]
    samples_df = create_small_table(
        spark, samples, "key string, time timestamp, lag int"
    )
    breaches_df = find_sustained_breaches(
        samples_df, ["key"], "time", "lag", col("lag") > 60, 5 * MINUTE
    )
    assert values(breaches_df) == [
        ("a", at("2026-05-01T23:58"), at("2026-05-03T00:01"), 2, 90)
    ]
