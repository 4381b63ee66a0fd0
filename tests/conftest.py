import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from clearloom.operators.timeline import SLICE_ROWS_SETTING
from clearloom.session import build_session
from clearloom.sources.schemas import SCHEMAS
from clearloom.streaming.runner import StreamOptions
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # For thousands of tiny jobs, fast JIT compilation and young-generation reuse matter more than peak speed.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn768m",
        # Every sort, aggregate and broadcast allocates a full memory page; the default far exceeds any test table.
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with a half-hour offset and DST exposes any day or hour not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        # A small slice size makes the most frequent keys in the test tables exercise the hot-key code path.
        SLICE_ROWS_SETTING: "5",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def started_checks():
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run_ahead(request, started_checks):
    """Run ``check(job)`` concurrently for all cases of a test parametrized by job; each case awaits its own result.

    On small tables, planning and scheduling dominate a job's runtime, so this makes the suite several times faster.
    """
    pool, futures_by_test = started_checks

    def run_check(check, job):
        if request.function not in futures_by_test:
            cases = (
                item
                for item in request.session.items
                if getattr(item, "function", None) is request.function
            )
            jobs = [case.callspec.params["job"] for case in cases]
            futures_by_test[request.function] = {
                case_job: pool.submit(check, case_job) for case_job in jobs
            }
        futures_by_test[request.function][job].result()

    return run_check


@pytest.fixture
def stream_options(tmp_path):
    """Return stream options with a target directory and catalog namespaces isolated to this test."""
    return StreamOptions(
        target=str(tmp_path / "target"), namespace_prefix=f"test_{uuid.uuid4().hex}_"
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
