"""Helpers for comparing Spark results against DuckDB and against each other."""

import math
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from clearloom.sources.schemas import SCHEMAS
from clearloom.specs import load_spec


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    # By default DuckDB spills into the working directory, which is the repository.
    spill_dir = Path(tempfile.gettempdir(), f"duckdb-{uuid.uuid4().hex}")
    connection = duckdb.connect(config={"temp_directory": str(spill_dir)})
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_spec(job: Callable, result_df: DataFrame, data_dir: str) -> int:
    """Assert that a job's column names, types and rows match its SQL spec, and return the row count."""
    spec = load_spec(job)
    with connect(data_dir) as connection:
        expected = pyarrow.table(connection.sql(spec.sql))
    actual = result_df.drop(*spec.omitted_columns).toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)
    return actual.num_rows


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pyarrow.DataType) -> str:
        if pyarrow.types.is_list(data_type):
            return f"array<{format_type(data_type.value_type)}>"
        return (
            "timestamp"
            if pyarrow.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _get_sorted_rows(table: DataFrame | pyarrow.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns_floats_last = sorted(
        table.columns, key=lambda column: pyarrow.types.is_floating(column.type)
    )
    rows = zip(*(column.to_pylist() for column in columns_floats_last))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
