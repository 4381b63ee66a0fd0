import re

import pytest
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from clearloom.operators.joins import flag_matches, splittable_join
from clearloom.operators.shapes import conform_to_schema
from clearloom.operators.versions import diff_snapshots, latest, top_per_key
from clearloom.sources.tables import create_small_table
from tests.plan_text import get_executed_plan
from tests.rows import values


def test_latest_with_filter_excludes_superseded_versions(spark):
    versions = [
        ("lowered", 1, 900),
        ("lowered", 2, 5),
        ("raised", 0, 5),
        ("raised", 3, 900),
        ("old", 0, 5),
    ]
    df = create_small_table(spark, versions, "key string, version int, amount int")
    assert values(latest(df, ["key"], ["version"], col("amount") > 100), "key") == [
        "raised"
    ]
    assert values(latest(df, ["key"], ["version"], col("amount") > 1000), "key") == []


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") > 10)
    plan = get_executed_plan(top_per_key(df, ["key"], ["id"], 100))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 100, Partial", plan
    )


def test_top_per_key_above_window_group_limit_threshold_limits_per_task_and_is_exact(
    spark,
):
    df = spark.range(0, 20_000, numPartitions=4).withColumn("key", col("id") >= 10)
    top_df = top_per_key(df, ["key"], [desc("id")], 1500)
    assert top_df.columns == df.columns
    assert sorted(values(top_df, "id")) == [*range(10), *range(18_500, 20_000)]
    assert re.search(
        r"Exchange hashpartitioning\(key#\d+, _task", get_executed_plan(top_df)
    )


def test_diff_snapshots_handles_incremental_upserts_and_deletes(spark):
    existing_rows = [
        (key, 1) for key in ("untouched", "rewritten", "changed", "removed")
    ]
    updates = [
        ("rewritten", 1, False),
        ("changed", None, False),
        ("added", None, False),
    ]
    updates += [("removed", 1, True), ("never stored", 1, True)]
    before_df = create_small_table(spark, existing_rows, "key string, value int")
    updates_df = create_small_table(
        spark, updates, "key string, value int, deletes boolean"
    )
    changes = dict(
        values(
            diff_snapshots(before_df, updates_df, ["key"], col("deletes")),
            "key",
            "change_type",
        )
    )
    assert changes == {
        change_type: change_type for change_type in ("added", "changed", "removed")
    }


def test_diff_snapshots_is_null_safe_and_distinguishes_nulls_from_missing_rows(spark):
    before_df = create_small_table(
        spark,
        [("same", None), ("changed", None), ("removed", None)],
        "key string, value int",
    )
    after_df = create_small_table(
        spark,
        [("same", None), ("changed", 1), ("added", None)],
        "key string, value int",
    )
    changes = dict(
        values(diff_snapshots(before_df, after_df, ["key"]), "key", "change_type")
    )
    assert changes == {
        change_type: change_type for change_type in ("added", "changed", "removed")
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_enables_skew_join_against_aggregate(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key"
    )
    totals_df = spark.range(20_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    baseline_df = facts_df.join(totals_df, "key", how)
    splittable_df = splittable_join(facts_df, totals_df, ["key"], how)
    assert set(values(splittable_df)) == set(values(baseline_df))
    assert "skew=true" in get_executed_plan(splittable_df)
    assert "skew=true" not in get_executed_plan(baseline_df)


def test_flag_matches_does_not_duplicate_rows_or_match_null_keys(spark):
    df = create_small_table(
        spark, [(1, "a"), (2, "b"), (3, None)], "id int, key string"
    )
    lookup_df = create_small_table(spark, [("a",), ("a",), (None,)], "key string")
    flagged_df = flag_matches(df, lookup_df, ["key"], "found")
    assert sorted(values(flagged_df, "id", "found")) == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_conform_to_schema_falls_back_to_legacy_column_then_default(spark):
    df = create_small_table(
        spark, [("new", "old"), (None, "old"), (None, None)], "code string, mcc string"
    )
    result_df = conform_to_schema(
        df,
        StructType.fromDDL("code string, score double"),
        {"code": "mcc"},
        {"code": "none"},
    )
    assert values(result_df) == [("new", None), ("old", None), ("none", None)]
