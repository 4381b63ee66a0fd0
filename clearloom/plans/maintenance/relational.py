"""Load CSV exports from the operational systems into typed tables."""

from pyspark.sql import DataFrame

from clearloom.operators.rules import require_unique
from clearloom.parallel import run_in_parallel
from clearloom.sources.files import read_csv
from clearloom.sources.schemas import RELATIONAL_SCHEMAS
from clearloom.sources.warehouse import Warehouse

# Keys that reports use for joins and counts. They must be non-null and unique.
UNIQUE_IDS = {"payments": "transaction_id", "counterparties": "counterparty_id"}


def load(
    export_dir: str, warehouse: Warehouse, line_separator: str = "\n"
) -> dict[str, DataFrame]:
    """Overwrite each ``relational.<name>`` table with the CSV files in ``<export_dir>/<name>``.

    A null or duplicate key fails the load before anything is written. A row that does not match its schema
    also fails the load and leaves that table unchanged.
    """
    spark = warehouse.spark
    exports = {
        name: read_csv(spark, f"{export_dir}/{name}", schema, line_separator)
        for name, schema in RELATIONAL_SCHEMAS.items()
    }
    run_in_parallel(
        spark,
        UNIQUE_IDS,
        lambda name: require_unique(exports[name], UNIQUE_IDS[name], name),
    )
    for name in exports:
        warehouse.claim(f"relational.{name}")
    run_in_parallel(
        spark,
        exports,
        lambda name: warehouse.replace(f"relational.{name}", exports[name]),
    )
    return {name: warehouse.read(f"relational.{name}") for name in exports}
