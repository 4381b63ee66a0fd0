"""Money and ratio arithmetic that defers rounding to the final step."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

from clearloom.functions import ColumnOrName, as_column

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
SCORE = "decimal(5,4)"


def mean_amount(amount: ColumnOrName) -> Column:
    """Aggregate function: return the mean as a double. Spark's decimal ``avg`` would round it to six places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def sum_where(amount: ColumnOrName, condition: Column) -> Column:
    """Aggregate function: sum the amounts that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0)).cast(MONEY_TOTAL)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide two integers as decimals and round half up to two places. Return null if the divisor is 0."""
    decimal_type = "decimal(19,0)"
    return F.round(
        try_divide(
            as_column(dividend).cast(decimal_type),
            as_column(divisor).cast(decimal_type),
        ),
        2,
    )


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return rounded_quotient(as_column(part) * 100, total).cast("decimal(5,2)")


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)
