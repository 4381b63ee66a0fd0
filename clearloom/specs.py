"""Reference SQL queries for job results, which the tests run on DuckDB and compare with Spark.

A job's spec is the ``.sql`` file of the same name in the job's directory. Two header comments are
supported: ``-- uses: a, b`` lists other ``.sql`` files in the library that it reads as tables, and
``-- omits: c`` lists result columns that SQL cannot reproduce, such as an ingest timestamp.
"""

import inspect
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

_SPECS_DIR = Path(__file__).parent


@dataclass(frozen=True)
class Spec:
    sql: str
    omitted_columns: tuple[str, ...]


def load_spec(job: Callable) -> Spec | None:
    """Load a job's SQL spec with its dependencies inlined as CTEs, or return None if it has no spec."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    tables = {**_find_referenced_tables(query), "job_result": query}
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in tables.items())
    return Spec(f"WITH {ctes}\nSELECT * FROM job_result", _parse_header(query, "omits"))


def _find_referenced_tables(query: str) -> dict[str, str]:
    tables: dict[str, str] = {}
    for name in _parse_header(query, "uses"):
        (path,) = _SPECS_DIR.rglob(f"{name}.sql")
        body = path.read_text(encoding="utf-8")
        tables |= {**_find_referenced_tables(body), name: body}
    return tables


def _parse_header(query: str, key: str) -> tuple[str, ...]:
    match = re.search(rf"^-- {key}: (.+)$", query, re.MULTILINE)
    return tuple(match[1].split(", ")) if match else ()
