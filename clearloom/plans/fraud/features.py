"""Per-payment features computed from customer and counterparty payment history."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    stddev_samp,
    unix_micros,
    when,
)

from clearloom.clock import DAY, HOUR
from clearloom.functions.times import elapsed, to_micros
from clearloom.operators.timeline import with_window_columns
from clearloom.plans.fraud.signals import is_risky
from clearloom.plans.payments.parties import CUSTOMER_KEY, with_counterparty

PAYMENT_ORDER = ("transaction_date", "transaction_id")
ROLLING_WINDOWS = {"transaction_count_24h": DAY, "transaction_count_30d": 30 * DAY}


def build_payment_features(payments: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Compute customer and counterparty window features for each payment.

    The future count, mean and standard deviation include later payments. They are useful for investigation,
    but would cause data leakage in a real-time scoring model; ``model`` defines its own features.
    """
    with_customer_stats = with_window_columns(
        payments.drop("created_at", "is_fraud"),
        CUSTOMER_KEY,
        PAYMENT_ORDER,
        running={"place": lit(1)},
        previous={"last_transaction_date": col("transaction_date")},
        overall={
            "payer_count": count("*"),
            "payer_total": F.sum("amount"),
            "spread": stddev_samp("amount"),
        },
    )
    with_counterparty_stats = with_window_columns(
        with_customer_stats,
        ["counterparty_id"],
        ["transaction_date"],
        running={"payee_count": lit(1)},
        like=payments,
    )
    features = with_counterparty_stats.select(
        "transaction_id",
        *CUSTOMER_KEY,
        "counterparty_id",
        "amount",
        col("status").alias("transaction_status"),
        "transaction_date",
        col("place").alias("customer_transaction_lifetime_count"),
        (col("payer_count") - col("place") + 1).alias(
            "customer_future_transaction_count"
        ),
        "last_transaction_date",
        elapsed("last_transaction_date", "transaction_date", HOUR).alias(
            "hours_since_last_transaction"
        ),
        col("payee_count").alias("counterparty_transaction_total"),
        (col("payer_total").cast("double") / col("payer_count")).alias(
            "customer_avg_amount"
        ),
        col("spread").alias("customer_stddev_amount"),
        is_risky().alias("risk_flag"),
    )
    return with_counterparty(features, counterparties, "counterparty_type")


def with_rolling_counts(
    payments: DataFrame, windows: Mapping[str, timedelta] = ROLLING_WINDOWS
) -> DataFrame:
    """Add the customer's payment count over each trailing time window, with both bounds inclusive.

    A sliding window frame is recomputed for every row, which is quadratic for high-volume customers. Instead,
    each payment emits +1 at its timestamp and -1 just after the window duration elapses, so each count is a
    running sum.
    """
    expiry_offsets = [to_micros(duration) + 1 for duration in windows.values()]
    delay = col("_delay")
    events = payments.withColumn(
        "_delay", explode(lit(sorted({0, *expiry_offsets})))
    ).withColumn("_time", unix_micros("transaction_date") + delay)
    deltas = {
        name: when(delay == 0, 1).when(delay == offset, -1)
        for name, offset in zip(windows, expiry_offsets)
    }
    return (
        with_window_columns(events, CUSTOMER_KEY, ["_time"], running=deltas)
        .filter(delay == 0)
        .drop("_delay", "_time")
    )
