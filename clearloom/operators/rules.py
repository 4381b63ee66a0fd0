"""Evaluation of named data quality rules.

A rule is a Boolean column. As with a SQL ``CHECK`` constraint, a row fails only if the rule is false. Null
passes, so not-null checks need a separate rule.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

Rules = Mapping[str, Column]


def failed_rules(rules: Rules) -> Column:
    """Return the sorted, comma-separated names of the rules that a row fails, or null if it passes all of them."""
    names = concat_ws(",", *(when(~rules[name], name) for name in sorted(rules)))
    return nullif(names, lit(""))


def evaluate_rules(
    df: DataFrame, rules: Rules, by: Sequence[str] = (), once_per: str | None = None
) -> DataFrame:
    """Count the rows that ``passed`` and ``failed`` each ``rule_name``, in one pass over the table.

    Args:
        by: columns to group by. Without any, an empty table still yields one row per rule.
        once_per: an id column shared by duplicate rows, so that they count once. Deduplication shuffles
            only the id and the rule results.
    """
    failure_flags = {
        f"_fails_{index}": rule.eqNullSafe(False)
        for index, rule in enumerate(rules.values())
    }
    flagged_df = df.withColumns(failure_flags)
    if once_per:
        flagged_df = flagged_df.select(once_per, *by, *failure_flags).distinct()
    totals = flagged_df.groupBy(*by).agg(
        count("*").alias("_total"),
        *(count_if(name).alias(name) for name in failure_flags),
    )
    rule_summaries = (
        struct(
            lit(rule_name).alias("rule_name"),
            (col("_total") - col(failure_col)).alias("passed"),
            col(failure_col).alias("failed"),
        )
        for rule_name, failure_col in zip(rules, failure_flags)
    )
    return totals.select(*by, inline(array(*rule_summaries)))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *aggregates)
        .filter(col("row_count") > 1)
    )


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``ValueError`` with one example violation if ``key`` has null or duplicate values."""
    violation = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1)).first()
    )
    if violation:
        raise ValueError(
            f"{table_name} has {violation['count']} row(s) with {key} = {violation[key]!r}"
        )
