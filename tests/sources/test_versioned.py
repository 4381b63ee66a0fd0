from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit
from pyspark.sql.types import StructType

from clearloom.sources.keyed import UpsertTable
from clearloom.sources.tables import create_small_table
from clearloom.sources.versioned import VersionedTable
from tests.plan_text import get_executed_plan
from tests.rows import values


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_replace_and_append_keep_earlier_versions_readable(spark, stored):
    stored.replace(spark.range(2))
    stored.append(spark.range(2, 3))
    stored.replace(spark.range(10, 11))
    stored.append(spark.range(11, 12))
    assert sorted(values(stored.read())) == [10, 11]
    assert sorted(values(stored.read(versions=stored.versions(through=2)))) == [0, 1, 2]
    assert [Path(folder).exists() for folder in stored.obsolete_folders()] == [
        True,
        True,
    ]


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.replace(spark.range(3))
    with pytest.raises(PySparkException):
        stored.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert sorted(values(stored.read())) == [0, 1, 2]
    stored.replace(spark.range(1))
    assert values(stored.read()) == [0]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        assert values(VersionedTable(spark, str(tmp_path)).replace(spark.range(1))) == [
            0
        ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_with_same_tag_is_idempotent(spark, stored):
    for tag in ("batch-1", "batch-1", "batch-2"):
        stored.append(spark.range(1), tag)
    assert values(stored.read()) == [0, 0]


def test_added_column_is_null_in_existing_rows(spark, stored):
    stored.append(spark.range(1))
    stored.append(spark.range(1, 2).withColumn("note", lit("new")))
    assert sorted(values(stored.read())) == [(0, None), (1, "new")]


def test_read_raises_for_unwritten_table(stored):
    with pytest.raises(FileNotFoundError):
        stored.read()


@pytest.mark.parametrize("keep_first", [False, True])
def test_merge_deduplicates_by_key_and_compacts_versions(spark, stored, keep_first):
    schema = "key int, revision int"
    upsert_table = UpsertTable(
        stored, StructType.fromDDL(schema), ["key"], ["revision"], keep_first
    )
    assert values(upsert_table.read()) == values(spark.sql(upsert_table.as_sql())) == []
    rng, all_rows = Random(0), []
    for _ in range(8):
        batch = [
            (rng.randrange(30), rng.randrange(100)) for _ in range(rng.randrange(20))
        ]
        upsert_table.merge(create_small_table(spark, batch, schema))
        all_rows += batch
    expected = dict(sorted(all_rows, reverse=keep_first))
    assert (
        sorted(values(upsert_table.read()))
        == sorted(values(spark.sql(upsert_table.as_sql())))
        == sorted(expected.items())
    )
    assert len(stored.versions()) <= 3


def test_small_merge_does_not_rewrite_or_shuffle_large_table(spark, stored):
    large_df = spark.range(50_000).select(
        col("id").alias("key"), lit(1).alias("revision")
    )
    upsert_table = UpsertTable(stored, large_df.schema, ["key"], ["revision"])
    upsert_table.start_from(large_df)
    upsert_table.merge(large_df.filter("key = 7").withColumn("revision", lit(2)))
    assert stored.versions()[:1] == stored.pinned_versions()
    assert "LeftAnti, BuildRight" in get_executed_plan(upsert_table.read())
    assert values(upsert_table.read().agg(count("*"), F.sum("revision"))) == [
        (50_000, 50_001)
    ]


def test_initial_snapshot_is_never_listed_as_obsolete(spark, stored):
    initial_df, updated_df = (
        create_small_table(spark, [(1, revision)], "key int, revision int")
        for revision in (1, 2)
    )
    upsert_table = UpsertTable(stored, initial_df.schema, ["key"], ["revision"])
    upsert_table.start_from(initial_df)
    upsert_table.merge(updated_df)
    upsert_table.start_from(updated_df)
    assert len(stored.versions()) == len(stored.obsolete_folders()) == 1
    assert (values(upsert_table.starting_rows()), values(upsert_table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_each_row_is_reported_as_kept_updated_or_inserted(spark, stored):
    initial_df = create_small_table(
        spark, [(1, None), (2, None)], "key int, revision int"
    )
    upsert_table = UpsertTable(stored, initial_df.schema, ["key"], ["revision"])
    upsert_table.start_from(initial_df)
    upsert_table.merge(
        create_small_table(spark, [(2, 1), (3, 1), (3, 2)], "key int, revision int")
    )
    actions = values(upsert_table.read_with_actions(col("revision").isNotNull()))
    assert sorted(actions) == [(1, None, "kept"), (2, 1, "updated"), (3, 2, "inserted")]


def test_keys_are_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("clearloom.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    large_df = spark.range(50_000).selectExpr("md5(string(id)) AS key", "1 AS revision")
    upsert_table = UpsertTable(stored, large_df.schema, ["key"], ["revision"])
    upsert_table.start_from(large_df)
    upsert_table.merge(
        create_small_table(spark, [("k" * 20_000, 2)], "key string, revision int")
    )
    assert stored.size_in_bytes(stored.versions()[-1]) < 10_000
    assert "Broadcast" not in get_executed_plan(upsert_table.read())
    assert values(upsert_table.read().agg(count("*"), F.sum("revision"))) == [
        (50_001, 50_002)
    ]
