"""Data retention policies, filtering and reporting."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from clearloom.clock import DAY
from clearloom.functions.times import to_micros, micros_between
from clearloom.operators.joins import flag_matches
from clearloom.operators.shapes import union_with_label
from clearloom.sources.lake import current_accounts, is_test_traffic

DAYS_PER_YEAR = 365

# The statutory retention periods in years.
RETENTION_YEARS = {
    "raw_transactions": 7,
    "settlement_status": 7,
    "account_updates": 3,
    "fraud_scores": 5,
    "kyc_verdicts": 10,
    "identity_verdicts": 10,
    "counterparties": 2,
    "fx_rates": 1,
}
TEST_TRAFFIC_DAYS = 30
FRAUD_EVIDENCE_YEARS = 10


@dataclass(frozen=True)
class RetentionRule:
    """Retain a row for ``days`` after the SQL expression ``time``. The first matching exception overrides ``days``."""

    time: str
    days: int
    exceptions: Sequence[tuple[Callable[[], Column], int]] = ()

    def period(self) -> Column:
        return coalesce(
            *(when(condition(), days) for condition, days in self.exceptions),
            lit(self.days),
        )

    def keeps(self, as_of: datetime) -> Column:
        """Return the filter for retained rows. Rows with a 0-day period or a null timestamp never expire."""
        age = micros_between(expr(self.time), as_of)
        period = self.period()
        return (
            (period == 0)
            | age.isNull()
            | (age <= period.cast("bigint") * to_micros(DAY))
        )


def is_fraud_evidence() -> Column:
    """Return a condition matching the rows flagged by ``mark_fraud_evidence``."""
    return col("is_fraud_evidence")


def _build_statutory_policy(
    table: str, time_expr: str, *exceptions: tuple[Callable[[], Column], int]
) -> dict[str, RetentionRule]:
    return {
        table: RetentionRule(
            time_expr, RETENTION_YEARS[table] * DAYS_PER_YEAR, exceptions
        )
    }


LAKE_RETENTION_POLICY = (
    _build_statutory_policy(
        "raw_transactions",
        "booking_timestamp",
        (is_test_traffic, TEST_TRAFFIC_DAYS),
        (is_fraud_evidence, FRAUD_EVIDENCE_YEARS * DAYS_PER_YEAR),
    )
    | _build_statutory_policy("settlement_status", "booking_timestamp")
    | _build_statutory_policy("account_updates", "last_updated")
    | _build_statutory_policy("fraud_scores", "evaluated_at")
    | _build_statutory_policy("kyc_verdicts", "verified_at")
    | _build_statutory_policy(
        "identity_verdicts", "coalesce(approved_at, published_at)"
    )
    | _build_statutory_policy("fx_rates", "tick_time")
)


def mark_fraud_evidence(
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    booked_before: datetime | None = None,
) -> DataFrame:
    """Flag transactions with at least one CRITICAL fraud score.

    If ``booked_before`` is set, rows booked at or after it are left unflagged and bypass the join. Use it when
    those rows are retained regardless, so that only the small set of older rows is shuffled.
    """
    critical_scores = fraud_scores.filter(col("risk_level") == "CRITICAL")
    if booked_before is None:
        return flag_matches(
            raw_transactions, critical_scores, ["transaction_id"], "is_fraud_evidence"
        )
    is_before_cutoff = col("booking_timestamp") < booked_before
    recent_df = raw_transactions.filter(~is_before_cutoff).withColumn(
        "is_fraud_evidence", lit(False)
    )
    return recent_df.union(
        mark_fraud_evidence(raw_transactions.filter(is_before_cutoff), fraud_scores)
    )


def kept_rows(
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    policy: Mapping[str, RetentionRule] = LAKE_RETENTION_POLICY,
) -> dict[str, DataFrame]:
    """Filter expired rows out of each table. Tables without a retention rule are returned unchanged."""
    retained_tables = dict(tables)
    for name in tables.keys() & policy.keys():
        df, rule = tables[name], policy[name]
        if evidence_days := dict(rule.exceptions).get(is_fraud_evidence):
            df = mark_fraud_evidence(
                df, tables["fraud_scores"], as_of - min(rule.days, evidence_days) * DAY
            )
        retained_tables[name] = df.filter(rule.keeps(as_of)).select(
            *tables[name].columns
        )
    return retained_tables


def build_retention_report(
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    policy: Mapping[str, RetentionRule] = LAKE_RETENTION_POLICY,
    with_empty: bool = False,
) -> DataFrame:
    """Count retained and expired rows per table and retention period.

    ``with_empty`` also includes empty tables, provided their rule has no exceptions.
    """

    def count_by_period(df: DataFrame, rule: RetentionRule) -> DataFrame:
        if is_fraud_evidence in dict(rule.exceptions):
            df = mark_fraud_evidence(df, tables["fraud_scores"])
        is_retained = rule.keeps(as_of)
        period = rule.period().alias("retention_days")
        aggregations = (
            count_if(is_retained).alias("kept_rows"),
            count_if(~is_retained).alias("expired_rows"),
            F.min(when(is_retained, expr(rule.time))).alias("oldest_kept"),
        )
        return (
            df.agg(period, *aggregations)
            if with_empty and not rule.exceptions
            else df.groupBy(period).agg(*aggregations)
        )

    return union_with_label(
        {
            name: count_by_period(df, policy[name])
            for name, df in tables.items()
            if name in policy
        },
        "table_name",
    )


def find_dormant_entities(
    account_updates: DataFrame,
    counterparties: DataFrame,
    raw_transactions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Find master records past their retention period.

    The period starts at closure for accounts and at the last booking for counterparties.
    """
    closed_accounts = (
        current_accounts(account_updates)
        .filter(col("status") == "CLOSED")
        .select(
            col("account_id").alias("entity_id"),
            col("last_updated").alias("last_activity"),
        )
    )
    last_bookings = (
        raw_transactions.groupBy(col("merchant_id").alias("entity_id"))
        .agg(F.max("booking_timestamp").alias("last_activity"))
        .join(
            counterparties.select(col("counterparty_id").alias("entity_id")),
            "entity_id",
        )
    )

    def select_expired(entities: DataFrame, table: str) -> DataFrame:
        return entities.filter(
            col("last_activity") < as_of - RETENTION_YEARS[table] * DAYS_PER_YEAR * DAY
        )

    return union_with_label(
        {
            "account": select_expired(closed_accounts, "account_updates"),
            "counterparty": select_expired(last_bookings, "counterparties"),
        },
        "entity_type",
    )
