"""Correlation between churn signals and FX market volatility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    covar_pop,
    date_add,
    explode,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from clearloom.functions.numbers import mean_amount
from clearloom.functions.times import utc_day
from clearloom.operators.patterns import Var, subject_patterns, match_patterns
from clearloom.operators.timeline import as_of_join
from clearloom.plans.churn import signals
from clearloom.plans.graph.mappings import TRANSACTIONS
from clearloom.plans.graph.questions import CUSTOMER, PAYMENT
from clearloom.plans.graph.store import Graphs
from clearloom.sources.workspace import materialize


def daily_churn_risk(graphs: Graphs) -> DataFrame:
    """Compute the daily mean risk of rated customers with a payment or an escalated ticket that day.

    A customer with a failed payment or an escalation contributes their latest review score as of that day;
    other customers contribute 0. Using the mean keeps the metric from rising with customer volume alone.
    """
    payment_patterns = subject_patterns(
        graphs[TRANSACTIONS],
        PAYMENT,
        transactionDate=Var("happened_at", "timestamp"),
        transactionStatus=Var("status"),
        transactionDebtor=CUSTOMER,
    )
    daily_activity = materialize(
        match_patterns(*payment_patterns)
        .select(
            "customer", "happened_at", (col("status") == "failed").alias("troubled")
        )
        .union(signals.escalations(graphs).select("customer", "happened_at", lit(True)))
        .groupBy("customer", utc_day("happened_at").alias("day"))
        .agg(bool_or("troubled").alias("troubled"))
    )
    reviews = materialize(
        signals.get_risk_scores(graphs, lastReviewDate=Var("reviewed_at", "timestamp"))
        .join(signals.get_known_customers(graphs), "customer", "left_semi")
        .withColumn("day", utc_day("reviewed_at"))
    )
    scored_activity = as_of_join(
        daily_activity,
        reviews,
        ["customer"],
        "day",
        ["day", "reviewed_at", "risk_score"],
    )
    risk = when(col("troubled"), col("event.risk_score")).otherwise(0)
    return (
        scored_activity.filter(col("event").isNotNull())
        .groupBy("day")
        .agg(mean_amount(risk).alias("churn_risk"))
    )


def daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the rate's coefficient of variation for each currency pair and day with at least two ticks."""
    return (
        ticks.groupBy("currency_pair", utc_day("tick_time").alias("day"))
        .agg((stddev_samp("rate") / avg("rate")).alias("volatility"))
        .dropna()
    )


def correlate_with_lags(
    volatility: DataFrame, churn_risk: DataFrame, max_lag_days: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of daily volatility with churn risk ``lag_days`` later, per pair and lag.

    ``t_statistic`` measures statistical significance; an absolute value above about 2 is worth investigating.
    Both statistics are null with fewer than three days or a constant series.
    """
    r = col("correlation")
    day_count = col("day_count")
    stddev_product = stddev_pop("volatility") * stddev_pop("churn_risk")
    pearson = try_divide(covar_pop("volatility", "churn_risk"), stddev_product)
    return (
        volatility.withColumn("lag_days", explode(lit(list(range(max_lag_days + 1)))))
        .withColumn("day", date_add("day", "lag_days"))
        .join(churn_risk, "day")
        .groupBy("currency_pair", "lag_days")
        .agg(
            count("*").alias("day_count"),
            avg("volatility").alias("avg_volatility"),
            avg("churn_risk").alias("avg_churn_risk"),
            when(count("*") >= 3, pearson).alias("correlation"),
        )
        .withColumn(
            "t_statistic",
            when(F.abs(r) < 1 - 1e-9, r * sqrt((day_count - 2) / (1 - r * r))),
        )
    )
