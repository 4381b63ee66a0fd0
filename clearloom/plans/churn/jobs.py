"""Churn analysis. The lookback window for recent signals begins at the start of the day 30 days before ``as_of``.

Jobs read the graphs from the triple store at ``store`` if provided, and otherwise map the tables in
``data_dir`` on the fly.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clearloom.clock import DEFAULT_AS_OF, start_of_day
from clearloom.plans.churn import markets, reports, signals
from clearloom.plans.graph.mappings import ACCOUNTS, RISK, TRANSACTIONS
from clearloom.plans.graph.store import open_graph, open_graphs
from clearloom.sources.files import open_export_table
from clearloom.sources.lake import get_valid_ticks
from clearloom.sources.tables import read_table
from clearloom.sources.workspace import new_work_path

RECENT_DAYS = 30

_TABLES = {ACCOUNTS: "customers", TRANSACTIONS: "payments", RISK: "risk_profiles"}
_WITH_TICKETS = (*_TABLES.values(), "support_tickets")


def churn_risk_report(
    spark: SparkSession,
    data_dir: str,
    accounts: str | None = None,
    transactions: str | None = None,
    risk: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    target: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Report the highest-risk customers with a recent failed payment, with a recommended retention action.

    ``accounts``, ``transactions`` and ``risk`` are the paths of the stored domain graphs; an omitted graph
    is mapped from its source table. A missing graph fails the job, because a report without one domain
    would understate churn risk. The report is written as JSON to ``<target>/churn_risk_report``.
    """
    graph_paths = {ACCOUNTS: accounts, TRANSACTIONS: transactions, RISK: risk}
    graphs = {
        **open_graphs(
            spark,
            data_dir,
            None,
            *(_TABLES[name] for name, path in graph_paths.items() if not path),
        ),
        **{name: open_graph(spark, path) for name, path in graph_paths.items() if path},
    }
    report = reports.get_highest_risk_customers(
        graphs, start_of_day(as_of, RECENT_DAYS), limit
    )
    return open_export_table(
        spark, f"{target or new_work_path(spark, 'churn')}/churn_risk_report", "json"
    ).replace(report)


def churn_summary(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 50,
) -> DataFrame:
    """Summarize the churn report with row counts and score statistics per recommended action."""
    graphs = open_graphs(spark, data_dir, store, *_TABLES.values())
    return reports.summarize_by_action(
        reports.get_highest_risk_customers(
            graphs, start_of_day(as_of, RECENT_DAYS), limit
        )
    )


def churn_candidates(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return all customers with a high risk score and a recent failed payment."""
    return reports.find_candidates(
        open_graphs(spark, data_dir, store, *_TABLES.values()),
        start_of_day(as_of, RECENT_DAYS),
    )


def churn_with_escalations(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return high-risk customers who recently had both a failed payment and at least three escalated tickets."""
    return reports.find_escalated_candidates(
        open_graphs(spark, data_dir, store, *_WITH_TICKETS),
        start_of_day(as_of, RECENT_DAYS),
    )


def churn_tiers(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Assign each rated customer an outreach tier based on risk score, failed payments and escalations."""
    return reports.assign_tiers(
        open_graphs(spark, data_dir, store, *_WITH_TICKETS),
        start_of_day(as_of, RECENT_DAYS),
    )


def inferred_customer_signals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Infer each customer's risk, dissatisfaction and churn triples from the ontology's rules."""
    return signals.infer_triples(open_graphs(spark, data_dir, store, *_WITH_TICKETS))


def churn_market_correlation(
    spark: SparkSession, data_dir: str, store: str | None = None, max_lag_days: int = 3
) -> DataFrame:
    """Correlate daily churn risk with each currency pair's volatility at lags of 0 to ``max_lag_days`` days."""
    churn_risk = markets.daily_churn_risk(
        open_graphs(spark, data_dir, store, *_WITH_TICKETS)
    )
    volatility = markets.daily_volatility(
        get_valid_ticks(read_table(spark, data_dir, "fx_rates"))
    )
    return markets.correlate_with_lags(volatility, churn_risk, max_lag_days)
