"""Column expressions that use only Spark built-in functions and support both batch and streaming queries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: object) -> Column:
    """Convert a column, column name or non-string literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)
