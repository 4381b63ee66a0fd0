from pathlib import Path

import pytest

from clearloom.clock import DAY
from clearloom.plans.maintenance import jobs, layout
from clearloom.sources.files import write_csv
from clearloom.sources.schemas import RELATIONAL_SCHEMAS
from clearloom.sources.tables import read_table
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.warehouse import BY_BOOKING_DAY
from tests.comparison import assert_matches_spec, assert_same_rows
from tests.rows import NOW, table, values


@pytest.fixture(scope="module")
def fragmented(spark, tmp_path_factory):
    """Write a table with two daily partitions: 420 duplicate rows in 21 files, and one row in a single file."""
    path = tmp_path_factory.mktemp("fragmented") / "table"
    df = table(
        spark,
        "raw_transactions",
        *[{"record_id": 1}] * 420,
        {"booking_timestamp": NOW - DAY},
    )
    writer = (
        BY_BOOKING_DAY.with_partition_columns(df)
        .coalesce(1)
        .write.option("maxRecordsPerFile", 20)
    )
    writer.partitionBy("booking_day").parquet(str(path))
    return path


def test_layout_report_matches_files_on_disk(spark, fragmented):
    report_df = jobs.inspect_table_files(spark, str(fragmented)).orderBy("booking_day")
    assert values(report_df, "row_count", "is_skewed", "is_fragmented") == [
        (1, False, False),
        (420, True, True),
    ]
    for day, file_count, total_bytes in values(
        report_df, "booking_day", "file_count", "total_bytes"
    ):
        sizes = [
            file.stat().st_size
            for file in fragmented.glob(f"booking_day={day}/*.parquet")
        ]
        assert (file_count, total_bytes) == (len(sizes), sum(sizes))


@pytest.mark.parametrize(("grain", "folders"), [("day", 2), ("month", 1)])
def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, fragmented, tmp_path, grain, folders
):
    report_df = jobs.compact_transaction_files(
        spark, str(fragmented), str(tmp_path), grain
    )
    counts = values(
        report_df, "row_count", "record_count", "files_before", "files_after"
    )
    assert sorted(counts) == [(1, 1, 1, 1), (420, 1, 21, 1)]
    assert (
        len(list(tmp_path.glob(f"transactions/*/booking_{grain}=*/*.parquet")))
        == folders
    )
    layout_df = jobs.inspect_table_files(
        spark, f"{tmp_path}/transactions", f"booking_{grain}"
    )
    assert values(layout_df, "file_count") == [1] * folders
    source_df = spark.read.parquet(str(fragmented))
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/transactions")
        .read()
        .select(*source_df.columns),
        source_df,
    )


def test_compaction_splits_large_partition_of_duplicate_rows_evenly(
    spark, fragmented, tmp_path
):
    day_bytes = sum(
        file.stat().st_size
        for file in fragmented.glob("booking_day=2026-05-30/*.parquet")
    )
    compacted_df = layout.compact(
        spark.read.parquet(str(fragmented)),
        str(tmp_path),
        BY_BOOKING_DAY,
        day_bytes // 3,
    )
    smallest_count, *split_counts = sorted(
        values(layout.get_file_stats(compacted_df, ["booking_day"]), "rows")
    )
    assert (smallest_count, len(split_counts), sum(split_counts)) == (1, 3, 420)
    assert split_counts[0] > 100


def test_schema_evolution_rerun_does_not_rewrite_files_or_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    jobs.evolve_transaction_schema(spark, awkward_dir, str(tmp_path))
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    evolved_df = jobs.evolve_transaction_schema(spark, awkward_dir, str(tmp_path))
    assert_matches_spec(jobs.evolve_transaction_schema, evolved_df, awkward_dir)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    target_table = VersionedTable(spark, f"{tmp_path}/transactions")
    assert (
        "fraud_risk_score"
        not in target_table.read(versions=target_table.versions()[:1]).columns
    )


def test_csv_exports_round_trip_and_reject_duplicate_ids(
    spark, awkward_dir, tmp_path, stream_options
):
    target = stream_options.target
    prefix = stream_options.namespace_prefix
    for name in RELATIONAL_SCHEMAS:
        write_csv(read_table(spark, awkward_dir, name), str(tmp_path / name))
    jobs.load_csv_exports(spark, str(tmp_path), target, prefix)

    (payments_csv,) = Path(tmp_path, "payments").glob("*.csv")
    payments_csv.with_name("again.csv").write_bytes(payments_csv.read_bytes())
    with pytest.raises(ValueError, match="payments has 2 row"):
        jobs.load_csv_exports(spark, str(tmp_path), target, prefix)

    for name in RELATIONAL_SCHEMAS:
        assert_same_rows(
            spark.table(f"{prefix}relational.{name}"),
            read_table(spark, awkward_dir, name),
        )
