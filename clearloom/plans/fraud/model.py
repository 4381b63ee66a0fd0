"""Logistic regression fraud model trained on investigators' labels.

No feature uses a label or a later payment, so historical scores match what live scoring would have produced.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    hour,
    lit,
    log1p,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from clearloom.clock import HOUR, MINUTE
from clearloom.functions.times import elapsed, to_utc_ntz
from clearloom.operators.timeline import with_window_columns
from clearloom.plans.fraud.features import PAYMENT_ORDER
from clearloom.plans.payments.parties import CUSTOMER_KEY, has_status, with_counterparty
from clearloom.sources.tables import create_small_table
from clearloom.sources.versioned import VersionedTable
from clearloom.sources.workspace import materialize

STATELESS_FEATURES = (
    "log_amount",
    "failed",
    "at_night",
    "to_exchange",
    "to_unknown_payee",
)
HISTORY_FEATURES = ("in_burst", "first_payment", "above_usual")

_NIGHT_ENDS_AT_HOUR = 5
_BURST_GAP_MINUTES = 10
# L2 regularization strength, expressed as a number of examples. Only significant when labels are scarce.
_PRIOR_EXAMPLES = 10
_MODEL_SCHEMA = "intercept double, features array<string>, weights array<double>"


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression scored as a native column expression, for batch/streaming parity and codegen support."""

    intercept: float
    features: list[str]
    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, feature_names: Sequence[str]) -> "FraudModel":
        """Train on rows with an ``is_fraud`` label. If there are none, every payment scores 0.5."""
        labelled_df = examples.filter(col("is_fraud").isNotNull()).select(
            array(*feature_names).alias("features"),
            col("is_fraud").cast("double").alias("label"),
        )
        # Add one all-zero example per class to keep the fit finite when a class is missing.
        synthetic_df = examples.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(feature_names)), col("id").cast("double")
        )
        training_df = labelled_df.union(synthetic_df).withColumn(
            "features", array_to_vector("features")
        )
        fitted_model = LogisticRegression(
            regParam=_PRIOR_EXAMPLES / training_df.count(), tol=1e-5
        ).fit(training_df)
        # The low-order bits depend on task completion order; round to make training reproducible.
        weights = [
            round(float(weight), 6) for weight in fitted_model.coefficients.toArray()
        ]
        return cls(round(fitted_model.intercept, 6), list(feature_names), weights)

    def probability(self) -> Column:
        terms = (
            col(name) * weight for name, weight in zip(self.features, self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.intercept, self.features, self.weights)
        VersionedTable(spark, path).replace(
            create_small_table(spark, [row], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load the latest model saved at ``path``. Raises ``FileNotFoundError`` if there is none."""
        return cls(
            *VersionedTable(spark, path).read(StructType.fromDDL(_MODEL_SCHEMA)).first()
        )


def with_stateless_features(
    payments: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Add ``STATELESS_FEATURES``. They need only the payment and its counterparty, so they also work on streams."""
    return with_counterparty(payments, counterparties, "counterparty_type").withColumns(
        {
            "log_amount": _log_amount(),
            "failed": _indicator(has_status("failed")),
            "at_night": _indicator(
                hour(to_utc_ntz("transaction_date")) < _NIGHT_ENDS_AT_HOUR
            ),
            "to_exchange": _indicator(col("counterparty_type") == "exchange"),
            "to_unknown_payee": _indicator(col("counterparty_type").isNull()),
        }
    )


def with_history_features(payments: DataFrame) -> DataFrame:
    """Add ``HISTORY_FEATURES`` and ``hours_since_last_transaction``, based on the customer's earlier payments."""
    history = with_window_columns(
        payments,
        CUSTOMER_KEY,
        PAYMENT_ORDER,
        running={"_count": lit(1), "_log_total": _log_amount().cast("decimal(12,8)")},
        previous={"_last_date": col("transaction_date")},
    )
    return history.select(
        *payments.columns,
        elapsed("_last_date", "transaction_date", HOUR).alias(
            "hours_since_last_transaction"
        ),
        _indicator(
            elapsed("_last_date", "transaction_date", MINUTE) <= _BURST_GAP_MINUTES
        ).alias("in_burst"),
        _indicator(col("_count") == 1).alias("first_payment"),
        (_log_amount() - col("_log_total").cast("double") / col("_count")).alias(
            "above_usual"
        ),
    )


def quality(predictions: DataFrame, score_column: str) -> DataFrame:
    """Evaluate labelled predictions, returning one row with class counts, ``roc_auc`` and ``brier_score``."""
    label = col("is_fraud")
    score_stats = materialize(
        predictions.filter(label.isNotNull())
        .groupBy(lit("all").alias("ranking"), col(score_column).alias("step"))
        .agg(
            count_if(label).alias("frauds"),
            count_if(~label).alias("legitimate"),
            F.sum((col(score_column) - label.cast("double")) ** 2).alias(
                "squared_error"
            ),
        )
    )
    cumulative_stats = with_window_columns(
        score_stats, ["ranking"], ["step"], running={"so_far": col("legitimate")}
    )
    score_stats = cumulative_stats.withColumn(
        "outranked", col("so_far") - col("legitimate") / 2
    )
    fraud_count, legitimate_count = (
        coalesce(F.sum(name), lit(0)) for name in ("frauds", "legitimate")
    )
    return score_stats.agg(
        fraud_count.alias("fraud_count"),
        legitimate_count.alias("legitimate_count"),
        try_divide(
            F.sum(col("frauds") * col("outranked")),
            fraud_count.cast("double") * legitimate_count,
        ).alias("roc_auc"),
        try_divide(F.sum("squared_error"), fraud_count + legitimate_count).alias(
            "brier_score"
        ),
    )


def _log_amount() -> Column:
    return log1p(F.abs("amount"))


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)
