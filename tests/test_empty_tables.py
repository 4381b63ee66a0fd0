"""A day without data is no error."""

import inspect

import pytest

from clearloom.registry import discover_jobs

TABLE_JOBS = [
    job
    for job in discover_jobs().values()
    if {"data_dir", "source"} & inspect.signature(job).parameters.keys()
]

# The reports that have a row per rule, table or day whatever the data.
FIXED_ROW_COUNTS = {
    "daily_risk_summary": 1,
    "erase_customers": 6,
    "ontology_export": 90,
    "sweep_ingested_tables": 3,
    "settlement_kyc_retention": 6,
    "transaction_quality_checks": 6,
    "master_data_quality_checks": 8,
    "risk_quality_checks": 8,
}


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, run_ahead, job):
    def check(job):
        assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
            job.__name__, 0
        )

    run_ahead(check, job)
