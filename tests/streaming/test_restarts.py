"""However a stream is cut, stopped or crashed, its tables end up the same."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from clearloom.registry import discover_jobs
from clearloom.specs import load_spec
from clearloom.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_spec
from tests.rows import write_tables

STREAMING_JOBS = [
    job
    for job in discover_jobs().values()
    if ".streaming." in job.__module__ and load_spec(job)
]

# The jobs that start from a lake table, which must therefore be complete before their first run.
INITIAL_TABLES = {
    "merge_transactions": "raw_transactions",
    "upsert_accounts": "account_updates",
}


def delete_latest_commits(target: str) -> None:
    """Leave the checkpoints as after a crash between writing a micro-batch and recording that it was written."""
    commit_logs = list(Path(target).glob("_checkpoints/*/*/commits"))
    assert commit_logs
    for commits in commit_logs:
        last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_disorder_a_restart_and_a_replayed_batch_change_nothing(
    spark, tmp_path, run_ahead, job
):
    def check(job):
        source = tmp_path / job.__name__ / "source"
        options = StreamOptions(
            str(tmp_path / job.__name__ / "target"),
            namespace_prefix=f"test_{uuid.uuid4().hex}_",
        )
        tables = generate_edge_case_tables(seed=2)
        if whole := INITIAL_TABLES.get(job.__name__):
            write_tables(source, **{whole: tables.pop(whole)})

        job(
            spark,
            write_tables(source, **{name: rows[::2] for name, rows in tables.items()}),
            options,
        )
        delete_latest_commits(options.target)
        data_dir = write_tables(
            source, **{name: rows[1::2] for name, rows in tables.items()}
        )

        assert (
            assert_matches_spec(
                job, job(spark, data_dir, replace(options, batch_limit=1)), data_dir
            )
            > 0
        )

    run_ahead(check, job)
