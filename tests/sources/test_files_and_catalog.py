from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from clearloom.sources import topics
from clearloom.sources.files import export, open_export_table, read_csv, write_csv
from clearloom.sources.tables import read_table, create_small_table, stream_table
from clearloom.sources.warehouse import PartitionLayout, Warehouse
from clearloom.sources.workspace import materialize, get_shared_root
from tests.comparison import assert_same_rows
from tests.rows import NOW, at, make_topic_message, table, values

SCHEMA = "text string, amount decimal(15,2), time timestamp, last string"
TEXTS = [
    *(None, "", " ", " a ", '"', '""', 'a,"b"', "\\", '\\"', "\\N", "null"),
    *("a\nb", "a\r\nb", "\r", "#", '\0"', "é😀", "x" * 70_000),
]


@pytest.fixture
def tricky(spark):
    rows = [
        (text, Decimal("-9999999999999.99"), at("2026-03-08T02:30:00.000001"), text)
        for text in TEXTS
    ]
    return create_small_table(spark, [*rows, rows[3], (None, None, None, None)], SCHEMA)


@pytest.fixture
def warehouse(spark, stream_options):
    return Warehouse(
        spark, stream_options.target, namespace_prefix=stream_options.namespace_prefix
    )


def test_csv_round_trip_is_lossless(spark, tricky, tmp_path):
    write_csv(tricky, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), SCHEMA), tricky)


def test_read_csv_supports_custom_line_separator_and_naive_timestamps(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b'time,note\r\n2026-05-30 12:00:00,"a\r\nb"\r\n,""\r\n'
    )
    df = read_csv(
        spark, str(tmp_path), "time timestamp, note string", line_separator="\r\n"
    )
    assert values(df) == [(NOW, "a\r\nb"), (None, "")]


@pytest.mark.parametrize(
    "content",
    ["id,amount\n1,much\n", "id,amount\n1\n", "id,amount\n1,2,3\n", "amount,id\n1,2\n"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id int, amount int").collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_export_replaces_previous_export_and_is_lossless(
    spark, tricky, tmp_path, file_format
):
    export(tricky.limit(1), str(tmp_path), file_format)
    export(tricky, str(tmp_path), file_format)
    assert_same_rows(
        open_export_table(spark, str(tmp_path), file_format).read(tricky.schema), tricky
    )


def test_csv_export_serializes_arrays_as_json(spark, tmp_path):
    export_dir = export(
        create_small_table(spark, [(["a", "b"],)], "reasons array<string>"),
        str(tmp_path),
        "csv",
    )
    assert values(read_csv(spark, export_dir, "reasons string")) == ['["a","b"]']


def test_append_creates_partitioned_table(spark, warehouse):
    layout = PartitionLayout(
        "tick_time",
        {"tick_year": "year", "tick_month": "month", "tick_hour": "hour"},
        ["currency_pair"],
    )
    for _ in range(2):
        warehouse.append(
            "market.rates",
            table(spark, "fx_rates", {"tick_time": at("2026-01-01T00:30")}),
            layout,
        )
    assert warehouse.read("market.rates").count() == 2
    assert Path(
        warehouse.root, "market/rates/tick_year=2026/tick_month=2026-01-01/tick_hour=0"
    ).is_dir()


def test_replace_points_catalog_table_to_new_data(spark, warehouse):
    for row_count in (3, 1):
        warehouse.replace("sales.numbers", spark.range(row_count))
        assert warehouse.read("sales.numbers").count() == row_count


def test_missing_table_raises_for_batch_and_streaming_reads(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table payments"):
        read_table(spark, str(tmp_path), "payments")
    with pytest.raises(FileNotFoundError, match="no table payments"):
        stream_table(spark, str(tmp_path), "payments")


def test_relative_root_resolves_against_working_directory(spark):
    assert (
        Warehouse(spark, "lake").location("sales.orders")
        == f"file:{Path.cwd()}/lake/sales/orders"
    )


def test_rejects_sql_injection_in_table_name(warehouse):
    with pytest.raises(ValueError, match="namespace.table"):
        warehouse.claim("a; DROP TABLE b.c")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_kafka_records_decode_like_logged_messages(spark):
    value = make_topic_message(topics.MERCHANTS, merchant_name="Café")[
        "payload"
    ].encode()
    kafka_df = create_small_table(
        spark,
        [
            (None, value, topics.MERCHANTS.name, 3, 41, NOW),
            (b"gone", None, topics.MERCHANTS.name, 3, 42, NOW),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    decoded_df = topics.decode(topics.from_kafka_records(kafka_df), topics.MERCHANTS)
    assert values(
        decoded_df, "partition_id", "message_offset", "merchant_name", "reason"
    ) == [
        (3, 41, "Café", None),
        (3, 42, None, "not_json_object"),
    ]


def test_kafka_options_are_parsed_from_source_uri():
    source_uri = "kafka://a:9092,b:9092?failOnDataLoss=false"
    assert topics.build_kafka_options(
        source_uri, [topics.FX_RATES, topics.BOND_PRICES], 500
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "market-rates-raw,market-prices-raw",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "failOnDataLoss": "false",
    }
