"""Helpers to union DataFrames, join them and conform them to a schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.types import StructType


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same schema, prepending each row's source table name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def merge_columns(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join vertically partitioned tables on ``keys``, keeping the first occurrence of any duplicate column."""

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.drop(*(name for name in left.columns if name not in keys)), list(keys)
        )

    return reduce(join, tables)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so that the optimizer does not inline a costly expression into filters and joins."""
    return df.withColumn(name, explode(array(value)))


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    legacy_names: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Conform rows written under any version of a schema to the current version.

    Each column takes the first non-null of its own value, the value under its legacy name, and its default.
    """
    legacy_names, defaults = legacy_names or {}, defaults or {}
    columns = []
    for field in schema:
        source_cols = (
            name
            for name in (field.name, legacy_names.get(field.name))
            if name in df.columns
        )
        candidates = (*map(col, source_cols), lit(defaults.get(field.name)))
        columns.append(
            coalesce(*(value.cast(field.dataType) for value in candidates)).alias(
                field.name
            )
        )
    return df.select(*columns)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema)
