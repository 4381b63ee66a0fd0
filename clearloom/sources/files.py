"""Table import and export using CSV, JSON, ORC or Parquet files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from clearloom.sources.versioned import VersionedTable

# By default, Spark truncates timestamps to milliseconds in text formats.
_FULL_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timeZone": "UTC",
}

# RFC 4180 quoting. As in a PostgreSQL export, an empty field is null and "" is an empty string.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _FULL_TIMESTAMPS | {"ignoreNullFields": "false"},
    "csv": _FULL_TIMESTAMPS | _CSV_DIALECT,
}


def open_export_table(
    spark: SparkSession, path: str, file_format: str
) -> VersionedTable:
    return VersionedTable(
        spark, path, file_format=file_format, options=EXPORT_OPTIONS[file_format]
    )


def export(df: DataFrame, path: str, file_format: str = "parquet") -> str:
    """Write ``df`` as the latest version under ``path`` and return that version's directory."""
    if file_format == "csv":
        nested_columns = (
            name
            for name, type_name in df.dtypes
            if type_name.startswith(("array", "map", "struct"))
        )
        df = df.withColumns({name: to_json(name) for name in nested_columns})
    table = open_export_table(df.sparkSession, path, file_format)
    table.replace(df)
    return table.folder(table.versions()[-1])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV that round-trips losslessly through ``read_csv``."""
    df.write.options(**EXPORT_OPTIONS["csv"]).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files, failing the job if a header or row does not match the schema.

    Quoted values may contain line breaks, so files are not splittable. Export large tables as many files.
    """
    # Spark reads values equal to nullValue (default "") as null. A random sentinel preserves empty strings.
    null_sentinel = uuid.uuid4().hex
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": null_sentinel,
        "timeZone": "UTC",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT | strict_options | {"lineSep": line_separator})
        .csv(path)
    )
