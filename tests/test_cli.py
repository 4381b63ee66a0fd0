import json
import re
from pathlib import Path

import pytest

from clearloom import cli
from clearloom.clock import HOUR
from clearloom.registry import discover_jobs
from clearloom.sources import topics
from tests.rows import NOW, make_topic_message, write_tables


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert job_name in parser.format_help()
        assert "--output" in capsys.readouterr().out


def test_parses_typed_options_and_exports_result(spark, tmp_path, capsys):
    pending_payments = [
        {"status": "pending", "transaction_date": NOW - hours * HOUR}
        for hours in (1, 2, 4, 3)
    ]
    data_dir = write_tables(tmp_path, payments=pending_payments, counterparties=[])
    options = [
        "--as-of",
        "2026-05-30T14:00+02:00",
        "--deadline",
        "90m",
        "--output-format",
        "json",
    ]
    sort_args = ["--order-by", "amount", "hours_pending:desc"]
    cli.main(
        [
            "pending_sla_breaches",
            data_dir,
            *options,
            *sort_args,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    (output_file,) = tmp_path.glob("out/*/*.json")
    assert [
        json.loads(line)["hours_pending"]
        for line in output_file.read_text().splitlines()
    ] == [4, 3, 2]
    assert capsys.readouterr().out.strip() == str(output_file.parent)


def test_streaming_job_accepts_source_target_and_checkpoint(
    spark, tmp_path, stream_options, capsys
):
    source = write_tables(
        tmp_path,
        topic_messages=[
            make_topic_message(topics.MERCHANTS, merchant_name="Corner Shop")
        ],
    )
    path_args = [
        "--target",
        stream_options.target,
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    cli.main(
        [
            "ingest_merchants",
            source,
            *path_args,
            "--namespace-prefix",
            stream_options.namespace_prefix,
        ]
    )
    assert "Corner Shop" in capsys.readouterr().out
    assert list(tmp_path.glob("progress/*/*/commits/0"))


@pytest.mark.parametrize("option", [["--deadline", "soon"], ["--as-of", "yesterday"]])
def test_rejects_invalid_option_before_spark_starts(option):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["pending_sla_breaches", "anywhere", *option])


def test_docs_list_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(discover_jobs())


def test_publishing_graph_requires_ingestion_time():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["transactions_graph", "anywhere", "--store", "elsewhere"])
