"""Payment scoring with features derived from the payer's payment history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from clearloom.operators.joins import splittable_join
from clearloom.plans.fraud.features import ROLLING_WINDOWS, with_rolling_counts
from clearloom.plans.fraud.model import (
    FraudModel,
    with_history_features,
    with_stateless_features,
)
from clearloom.plans.payments.parties import CUSTOMER_KEY
from clearloom.sources.workspace import materialize

REVIEW_THRESHOLD = 0.9


def rescore(
    payments: DataFrame,
    counterparties: DataFrame,
    model: FraudModel,
    live_from: datetime,
) -> DataFrame:
    """Rescore each payer's payments from their earliest ``is_new`` payment or ``live_from``, whichever is later.

    ``payments`` must contain each payer's full history.
    """
    payments = materialize(payments)
    changed_payers = (
        payments.filter("is_new")
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min("transaction_date").alias("changed_from"))
    )
    features = with_rolling_counts(with_history_features(payments))
    to_rescore = splittable_join(features, changed_payers, CUSTOMER_KEY).filter(
        col("transaction_date") >= greatest("changed_from", lit(live_from))
    )
    probability = model.probability().alias("fraud_probability")
    scores = with_stateless_features(to_rescore, counterparties).select(
        "transaction_id", *ROLLING_WINDOWS, "hours_since_last_transaction", probability
    )
    return scores.withColumn("flagged", col("fraud_probability") > REVIEW_THRESHOLD)
