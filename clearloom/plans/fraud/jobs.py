"""Fraud reports and model training over the payments table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clearloom.clock import DEFAULT_AS_OF, start_of_day
from clearloom.plans.fraud import features, model, signals
from clearloom.plans.payments.parties import CUSTOMER_KEY
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.versioned import publish
from clearloom.sources.workspace import materialize, new_work_path


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer and counterparty history features for each payment."""
    return features.build_payment_features(
        *read_tables(spark, data_dir, "payments", "counterparties")
    )


def trailing_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the customer's trailing 24-hour and 30-day payment counts."""
    payments = read_table(spark, data_dir, "payments")
    return features.with_rolling_counts(
        payments.select("transaction_id", *CUSTOMER_KEY, "transaction_date")
    )


def high_risk_payments(
    spark: SparkSession,
    data_dir: str,
    include_delayed: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return high-value, failed and, optionally, delayed payments with their risk category."""
    payments, counterparties = read_tables(
        spark, data_dir, "payments", "counterparties"
    )
    return signals.get_high_risk_payments(
        payments, counterparties, as_of if include_delayed else None
    )


def hourly_velocity(
    spark: SparkSession, data_dir: str, more_than: int = signals.MAX_PAYMENTS_PER_HOUR
) -> DataFrame:
    """Return hours in which a customer's payment velocity suggests account takeover or card testing."""
    return signals.busy_hours(read_table(spark, data_dir, "payments"), more_than)


def counterparty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate, volume and customer count per counterparty."""
    return signals.build_counterparty_profiles(
        *read_tables(spark, data_dir, "payments", "counterparties")
    )


def customer_behavior_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending statistics and failure rate per customer as a baseline for fraud detection."""
    return signals.build_customer_profiles(read_table(spark, data_dir, "payments"))


def fraud_model_training(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 14,
    target: str | None = None,
) -> DataFrame:
    """Train a fraud model on older labelled payments and score the payments in the holdout period.

    Saves the model to ``<target>/fraud_model`` and its holdout evaluation metrics to
    ``<target>/fraud_model_quality``.
    """
    target = target or new_work_path(spark, "fraud_model_training")
    payments, counterparties = read_tables(
        spark, data_dir, "payments", "counterparties"
    )
    feature_names = (*model.STATELESS_FEATURES, *model.HISTORY_FEATURES)
    examples = model.with_stateless_features(
        model.with_history_features(payments), counterparties
    )
    examples = materialize(
        examples.select(
            "transaction_id", "transaction_date", "is_fraud", *feature_names
        )
    )
    is_holdout = col("transaction_date") >= start_of_day(as_of, held_out_days)

    fitted_model = model.FraudModel.fit(examples.filter(~is_holdout), feature_names)
    fitted_model.save(spark, f"{target}/fraud_model")
    predictions = examples.filter(is_holdout).withColumn(
        "fraud_probability", fitted_model.probability()
    )
    publish(
        model.quality(predictions, "fraud_probability"), target, "fraud_model_quality"
    )
    return predictions.select("transaction_id", "fraud_probability")
