from random import Random

import pytest
from pyspark.sql.functions import col

from clearloom.clock import DAY, MINUTE
from clearloom.plans.fraud.jobs import fraud_model_training
from clearloom.plans.fraud.model import FraudModel
from clearloom.sources.tables import read_table
from clearloom.sources.versioned import VersionedTable
from clearloom.streaming.live.jobs import (
    fraud_model_scoring_stream,
    fraud_velocity_scoring_stream,
)
from tests.comparison import assert_same_rows
from tests.rows import NOW, at, values, write_tables

CUTOFF = at("2026-05-16")


def roc_auc(spark, data_dir, scores_df):
    """Compute ROC AUC as the fraction of (fraud, legitimate) pairs ranked correctly, counting ties as half."""
    labelled = values(
        scores_df.join(read_table(spark, data_dir, "payments"), "transaction_id"),
        scores_df[1],
        "is_fraud",
    )
    positives, negatives = (
        [score for score, label in labelled if label is is_fraud]
        for is_fraud in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


@pytest.fixture(scope="module")
def payments():
    rng = Random(0)
    return [
        {
            "transaction_id": f"pay_{i}",
            "customer_kyc_id": f"kyc_{rng.randrange(20)}",
            "counterparty_id": "unknown",
            "amount": (amount := rng.choice([-5, 0, 20, 9000])),
            "transaction_date": CUTOFF + rng.randrange(-500, 500) * MINUTE,
            "is_fraud": rng.choice(
                [None, amount > 1000, amount > 1000, rng.random() < 0.2]
            ),
        }
        for i in range(300)
    ]


def test_training_meets_auc_threshold_on_holdout_and_saves_metrics(
    spark, sample_dir, tmp_path
):
    scores_df = fraud_model_training(spark, sample_dir, target=str(tmp_path))
    holdout_df = read_table(spark, sample_dir, "payments").filter(
        col("transaction_date") >= CUTOFF
    )
    assert_same_rows(
        scores_df.select("transaction_id"), holdout_df.select("transaction_id")
    )
    auc = roc_auc(spark, sample_dir, scores_df)
    assert auc >= 0.75
    metrics_df = VersionedTable(spark, f"{tmp_path}/fraud_model_quality").read()
    assert values(metrics_df, "roc_auc") == [pytest.approx(auc, abs=1e-12)]
    assert "in_burst" in FraudModel.load(spark, f"{tmp_path}/fraud_model").features


def test_holdout_labels_and_future_payments_do_not_leak_into_scores(
    spark, payments, tmp_path
):
    relabelled = [
        (
            row | {"is_fraud": not row["is_fraud"]}
            if row["transaction_date"] >= CUTOFF
            else row
        )
        for row in payments
    ]
    future = [
        row
        | {"transaction_id": f"later_{row['transaction_id']}", "transaction_date": NOW}
        for row in payments
    ]
    before, after = (
        dict(
            values(
                fraud_model_training(
                    spark,
                    write_tables(tmp_path / name, payments=rows, counterparties=[]),
                )
            )
        )
        for name, rows in (("before", payments), ("after", relabelled + future))
    )
    assert before and before.items() < after.items()


@pytest.mark.parametrize("label", [None, False, True])
def test_training_on_single_class_or_unlabelled_data_produces_scores(
    spark, tmp_path, label
):
    rows = [
        {"transaction_date": CUTOFF + days * DAY, "is_fraud": label}
        for days in (-2, -1, 0)
    ]
    scores_df = fraud_model_training(
        spark, write_tables(tmp_path, payments=rows, counterparties=[])
    )
    (probability,) = values(scores_df, "fraud_probability")
    assert 0 < probability < 1


def test_streaming_scores_meet_auc_threshold_and_include_risk_level(spark, sample_dir):
    scores_df = fraud_model_scoring_stream(spark, sample_dir)
    assert roc_auc(spark, sample_dir, scores_df) >= 0.65
    for _, score, level in values(scores_df):
        assert level == (
            "LOW"
            if score < 0.3
            else "MEDIUM" if score < 0.7 else "HIGH" if score < 0.9 else "CRITICAL"
        )


def test_streaming_scores_are_consistent_across_restarts(
    spark, payments, tmp_path, stream_options
):
    sorted_payments = sorted(payments, key=lambda row: row["transaction_date"])
    for batch in (sorted_payments[:220], sorted_payments[220:]):
        source_dir = write_tables(tmp_path, payments=batch, counterparties=[])
        resumed_df = fraud_model_scoring_stream(spark, source_dir, stream_options)
    assert_same_rows(resumed_df, fraud_model_scoring_stream(spark, source_dir))


def test_scoring_stream_rejects_model_with_historical_features(
    spark, empty_dir, tmp_path
):
    FraudModel(0.0, ["in_burst"], [1.0]).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="in_burst"):
        fraud_model_scoring_stream(spark, empty_dir, model_path=str(tmp_path))


def test_streaming_scores_match_batch_after_late_arriving_payments(
    spark, payments, tmp_path, stream_options
):
    full_data_dir = write_tables(
        tmp_path / "whole", payments=payments, counterparties=[]
    )
    batch_scores_df = fraud_model_training(spark, full_data_dir, target=str(tmp_path))
    for batch in (payments[::2], payments[1::2]):
        source_dir = write_tables(
            tmp_path / "growing", payments=batch, counterparties=[]
        )
        stream_scores_df = fraud_velocity_scoring_stream(
            spark, source_dir, stream_options, model_path=f"{tmp_path}/fraud_model"
        )
    assert_same_rows(stream_scores_df.select(*batch_scores_df.columns), batch_scores_df)


def test_late_arriving_payment_removes_rescored_payment_from_manual_review(
    spark, tmp_path, stream_options
):
    FraudModel(-3.0, ["first_payment"], [9.0]).save(spark, f"{tmp_path}/model")
    for transaction_id, event_time in (("second", NOW), ("first", NOW - DAY)):
        payment = {"transaction_id": transaction_id, "transaction_date": event_time}
        source_dir = write_tables(tmp_path, payments=[payment], counterparties=[])
        fraud_velocity_scoring_stream(
            spark, source_dir, stream_options, model_path=f"{tmp_path}/model"
        )
        review_df = spark.table(
            f"{stream_options.namespace_prefix}risk_compliance.manual_review"
        )
        assert values(review_df, "transaction_id") == [transaction_id]
