"""Daily closing prices and position valuation.

Data is first aggregated to one row per key and day, so window partition sizes are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lag,
    lead,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from clearloom.functions.numbers import MONEY_TOTAL
from clearloom.functions.times import utc_day
from clearloom.operators.versions import earliest, latest
from clearloom.sources.lake import ACCOUNT_ORDER
from clearloom.sources.schemas import MESSAGE_POSITION
from clearloom.sources.workspace import materialize


def get_daily_bond_closes(prices: DataFrame) -> DataFrame:
    """Return each bond's daily closing quote and previous close. Resent quotes are deduplicated."""
    close = F.max(struct("price_time", "price", "bond_yield", *MESSAGE_POSITION)).alias(
        "close"
    )
    daily_closes = (
        earliest(prices, ["bond_isin", "price_time"], MESSAGE_POSITION)
        .groupBy("bond_isin", utc_day("price_time").alias("price_day"))
        .agg(count("*").alias("quote_count"), close)
        .withColumn(
            "previous",
            lag("close").over(Window.partitionBy("bond_isin").orderBy("price_day")),
        )
    )
    return daily_closes.select(
        "bond_isin",
        "price_day",
        "quote_count",
        col("close.price_time").alias("close_time"),
        col("close.price").alias("close_price"),
        col("close.bond_yield").alias("close_yield"),
        col("previous.price").alias("previous_close_price"),
        col("previous.bond_yield").alias("previous_close_yield"),
        *(f"close.{name}" for name in MESSAGE_POSITION),
    )


def value_positions(account_updates: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the account count, total balance and USD value per currency held, for each day with a tick.

    Uses the latest ``<currency>USD`` rate as of that day, falling back to the inverse of ``USD<currency>``.
    """
    ticks_by_day = ticks.groupBy("currency_pair", utc_day("tick_time").alias("day"))
    closes = materialize(ticks_by_day.agg(max_by("rate", "tick_time").alias("rate")))
    rates = _forward_fill(closes, "currency_pair", closes)

    def select_rates(pattern: str, rate_column: str) -> DataFrame:
        currency = regexp_extract("currency_pair", pattern, 1).alias("currency")
        matching_rates = rates.filter(col("currency_pair").rlike(pattern))
        return matching_rates.select(
            "valuation_day", currency, col("rate").alias(rate_column)
        )

    usd_rate = when(col("currency") == "USD", 1.0).otherwise(
        coalesce("direct", 1 / col("inverse"))
    )
    return (
        _forward_fill(_compute_daily_positions(account_updates), "currency", closes)
        .filter(col("account_count") > 0)
        .join(
            select_rates(r"(?s)\A(.*)USD\z", "direct"),
            ["valuation_day", "currency"],
            "left",
        )
        .join(
            select_rates(r"(?s)\AUSD(.*)\z", "inverse"),
            ["valuation_day", "currency"],
            "left",
        )
        .select(
            "valuation_day",
            "currency",
            "account_count",
            "total_balance",
            usd_rate.alias("usd_rate"),
        )
        .withColumn("usd_value", col("total_balance") * col("usd_rate"))
    )


def _compute_daily_positions(account_updates: DataFrame) -> DataFrame:
    """Return each currency's end-of-day account count and total balance for days with changes.

    Each account state is added to a running total on its start day and subtracted on the day it is superseded,
    which avoids generating a row per account per day.
    """
    states = latest(
        account_updates.withColumn("day", utc_day("last_updated")),
        ["account_id", "day"],
        ACCOUNT_ORDER,
    )
    intervals = states.withColumn(
        "until", lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    )
    sign = 1 - 2 * col("ended")
    cumulative_window = Window.partitionBy("currency").orderBy("day")
    return (
        intervals.select(
            "currency",
            "balance",
            posexplode(array("day", "until")).alias("ended", "day"),
        )
        .filter(col("day").isNotNull())
        .groupBy("currency", "day")
        .agg(
            F.sum(sign).alias("accounts"), F.sum(sign * col("balance")).alias("balance")
        )
        .select(
            "currency",
            "day",
            F.sum("accounts").over(cumulative_window).alias("account_count"),
            F.sum("balance")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("total_balance"),
        )
    )


def _forward_fill(changes: DataFrame, key: str, calendar: DataFrame) -> DataFrame:
    """Forward-fill each row to every ``valuation_day`` in ``calendar``, up to but excluding the key's next change."""
    day = col("valuation_day")
    return (
        changes.withColumn(
            "until", lead("day").over(Window.partitionBy(key).orderBy("day"))
        )
        .withColumn("days", calendar.agg(collect_set("day")).scalar())
        .select(*changes.columns, "until", explode("days").alias("valuation_day"))
        .filter((day >= col("day")) & (isnull("until") | (day < col("until"))))
    )
