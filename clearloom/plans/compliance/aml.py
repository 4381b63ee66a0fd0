"""Fraud alert compliance: review deadlines and the quarterly filing.

An alert is any evaluation above ``ALERT_SCORE``. A later, lower score does not remove it, because the
review obligation starts when the alert is raised.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from clearloom.clock import HOUR
from clearloom.functions.numbers import sum_where
from clearloom.functions.times import shift_time, utc_day
from clearloom.operators.timeline import with_next_event_time
from clearloom.sources.audit import succeeded
from clearloom.sources.lake import (
    SCORE_ORDER,
    filter_committed_as_of,
    current_accounts,
    current_transactions,
    is_test_traffic,
)

ALERT_SCORE = 0.9
REVIEW_DEADLINE = 2 * HOUR

# Suspicious activity must be reported at or above this total (31 CFR 1020.320).
FILING_THRESHOLD = 5000


def find_unreviewed_alerts(
    fraud_scores: DataFrame,
    audit_log: DataFrame,
    as_of: datetime,
    deadline: timedelta = REVIEW_DEADLINE,
) -> DataFrame:
    """Return alerts that missed their review deadline, with the time of the first late review if any."""
    alerts = (
        fraud_scores.filter(
            (col("fraud_score") > ALERT_SCORE)
            & (col("evaluated_at") <= as_of - deadline)
        )
        .select(
            "record_id", "transaction_id", "account_id", "fraud_score", "evaluated_at"
        )
        .distinct()
    )
    reviews = audit_log.filter(
        (col("request_action") == "review") & succeeded()
    ).select(
        col("subject_id").alias("transaction_id"),
        col("requested_at").alias("reviewed_at"),
    )
    reviewed_at = col("reviewed_at")
    return (
        with_next_event_time(
            alerts, reviews, ["transaction_id"], "evaluated_at", "reviewed_at"
        )
        .filter(
            reviewed_at.isNull() | (reviewed_at > shift_time("evaluated_at", deadline))
        )
        .withColumnRenamed("reviewed_at", "late_review_at")
    )


def build_quarterly_filing(
    raw_transactions: DataFrame,
    fraud_scores: DataFrame,
    account_updates: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one case per account and booking quarter with a transaction that ever raised an alert.

    Only rows committed by ``as_of`` are used, so a filing can be reproduced for a regulator years later.
    Amounts are absolute, so that a reversal does not net out the original amount. ``escalated_count`` counts
    alerted transactions whose first score was at or below ``ALERT_SCORE``, and ``withdrawn_count`` those
    whose latest score is. ``disposition`` is FILE once the amount of non-withdrawn alerts reaches
    ``FILING_THRESHOLD``, MONITOR below it, and CLOSE if all were withdrawn. Cases for accounts missing from
    the account master data are kept, with null holder columns.
    """
    score = col("fraud_score")
    sort_key = struct(*SCORE_ORDER)
    alert_histories = (
        filter_committed_as_of(fraud_scores, as_of)
        .groupBy("transaction_id")
        .agg(
            F.max(score).alias("peak_score"),
            F.min(when(score > ALERT_SCORE, col("evaluated_at"))).alias("alerted_at"),
            (min_by(score, sort_key) <= ALERT_SCORE).alias("escalated"),
            (max_by(score, sort_key) <= ALERT_SCORE).alias("withdrawn"),
            max_by("account_id", sort_key).alias("scored_account_id"),
        )
        .filter(col("peak_score") > ALERT_SCORE)
    )
    has_alert = col("alerted_at").isNotNull()
    abs_amount = F.abs("amount")
    cases = (
        current_transactions(filter_committed_as_of(raw_transactions, as_of))
        .filter(~is_test_traffic())
        .join(alert_histories, "transaction_id", "left")
        .groupBy(
            trunc(utc_day("booking_timestamp"), "quarter").alias("quarter_start"),
            coalesce("account_id", "scored_account_id").alias("account_id"),
        )
        .agg(
            count("*").alias("transaction_count"),
            F.sum(abs_amount).alias("total_amount"),
            count_if(has_alert).alias("alerted_count"),
            sum_where(abs_amount, has_alert).alias("alerted_amount"),
            sum_where(abs_amount, ~col("withdrawn")).alias("standing_amount"),
            sum_where(abs_amount, has_alert & (col("status") == "CLEARED")).alias(
                "cleared_amount"
            ),
            count_if("escalated").alias("escalated_count"),
            count_if("withdrawn").alias("withdrawn_count"),
            F.max("peak_score").alias("peak_score"),
            F.min("alerted_at").alias("first_alert_at"),
            F.max("alerted_at").alias("last_alert_at"),
        )
        .filter(col("alerted_count") > 0)
    )
    account_holders = current_accounts(
        filter_committed_as_of(account_updates, as_of)
    ).select(
        "account_id",
        "customer_id",
        "customer_name",
        col("status").alias("account_status"),
    )
    disposition = (
        when(col("standing_amount") >= FILING_THRESHOLD, "FILE")
        .when(col("withdrawn_count") < col("alerted_count"), "MONITOR")
        .otherwise("CLOSE")
    )
    case_number = row_number().over(
        Window.partitionBy("account_id").orderBy("quarter_start")
    )
    return cases.join(account_holders, "account_id", "left").select(
        "quarter_start",
        *account_holders.columns,
        *cases.drop("quarter_start", "account_id").columns,
        (case_number - 1).alias("earlier_cases"),
        disposition.alias("disposition"),
    )
