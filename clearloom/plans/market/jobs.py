"""Exchange-rate reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clearloom.clock import DEFAULT_AS_OF, start_of_day
from clearloom.plans.market import closes, feed_health, prices
from clearloom.sources.lake import get_valid_ticks
from clearloom.sources.tables import read_table
from clearloom.streaming import landed


def fx_volatility(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Report each currency pair's rate volatility over the last ``days`` full days."""
    start = start_of_day(as_of, days)
    return prices.volatility(
        get_valid_ticks(read_table(spark, data_dir, "fx_rates", since=start)),
        start,
        start_of_day(as_of),
    )


def fx_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC bars for every currency pair over the full history."""
    return prices.build_ohlc_bars(
        get_valid_ticks(read_table(spark, data_dir, "fx_rates"))
    )


def fx_large_moves(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    above: float = 0.02,
) -> DataFrame:
    """Report hourly bars since the start of yesterday whose relative move exceeds ``above``."""
    yesterday = start_of_day(as_of, 1)
    recent_rates = read_table(spark, data_dir, "fx_rates", since=yesterday).filter(
        col("tick_time") > yesterday
    )
    return prices.filter_large_moves(
        prices.build_ohlc_bars(get_valid_ticks(recent_rates)), above
    )


def fx_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each currency pair's feed at minute granularity."""
    return feed_health.find_feed_gaps(read_table(spark, data_dir, "fx_rates"))


def fx_benchmark_deviations(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Report quotes that deviate from the latest external benchmark rate."""
    return feed_health.find_benchmark_deviations(
        read_table(spark, data_dir, "fx_rates"), tolerance
    )


def bond_price_history(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Report each bond's daily closing price and yield, with source message lineage for auditing.

    Reads the ingest job's ``lake`` if given; otherwise ingests ``data_dir`` first.
    """
    return closes.get_daily_bond_closes(
        *landed.read_landed(spark, data_dir, lake, landed.BOND_PRICES)
    )


def currency_position_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each currency's balances in USD at every trading day's closing rate."""
    ticks = get_valid_ticks(read_table(spark, data_dir, "fx_rates"))
    return closes.value_positions(read_table(spark, data_dir, "account_updates"), ticks)
