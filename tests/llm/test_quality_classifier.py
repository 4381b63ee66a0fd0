import numpy as np
import pyarrow as pa
import pytest

from clearloom.llm import jobs
from clearloom.llm.calibration import Calibration, fit_calibration, sigmoid
from clearloom.llm.quality_classifier import (
    dual_coordinate_descent,
    extract_features,
    fit_quality_model,
    quality_score,
)
from clearloom.llm.tables import read_corpus_table
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, documents, junk, prose


def predict_scores(spark, model, texts):
    rows_by_id = collect_by_key(
        documents(spark, texts).select(
            "doc_id", quality_score(spark, model).alias("score")
        )
    )
    return [rows_by_id[doc_id]["score"] for doc_id in range(len(texts))]


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows)


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        *enumerate([*map(prose, range(60)), *map(junk, range(40)), None]),
        (0, prose(0)),
        (None, "no id"),
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(101)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts), labels(spark, label_rows), max_examples=90
    )
    scores = predict_scores(
        spark,
        model,
        [
            prose(500),
            prose(501, 100_000),
            *map(junk, range(500, 504)),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert min(scores[:2]) > 0.7 and max(scores[2:6]) < 0.3
    assert all(0 <= score <= 1 for score in scores) and scores[6] == scores[7]
    assert predict_scores(spark, model, []) == []


@pytest.mark.parametrize(
    "known, kept", [([], True), ([(0, 1)], True), ([(0, 0)], False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, known, kept):
    model = fit_quality_model(
        documents(spark, [prose(1)] * len(known)), labels(spark, known)
    )
    assert {
        score >= 0.3
        for score in predict_scores(spark, model, [prose(2), junk(3), None])
    } == {kept}


def test_features_are_deduplicated_and_do_not_span_documents():
    batch_features = extract_features(
        pa.array(["one two", "", "three three three", " One  two "])
    ).to_pylist()
    assert batch_features[:3] == [
        extract_features(pa.array([text]))[0].as_py()
        for text in ("one two", "", "three " * 9)
    ]
    assert len(set(batch_features[0]) & set(batch_features[3])) >= 3


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    features = (rng.random((40, 6)) < 0.6) * rng.normal(size=6)
    targets = rng.choice([-1.0, 1.0], 40)
    sparse_rows = [(np.flatnonzero(row), row[row != 0]) for row in features]
    weights, bias = dual_coordinate_descent(
        sparse_rows, 6, targets, 1.0, max_epochs=500
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - targets * (features @ params[:-1] + params[-1]), 0).sum()
        )

    fitted_params = np.append(weights, bias)
    assert (
        objective(fitted_params)
        <= min(objective(fitted_params + rng.normal(0, 0.1, 7)) for _ in range(2000))
        + 0.05
    )


def test_calibration_recovers_true_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    calibration = fit_calibration(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (3, -1), abs=0.15
    )
    assert fit_calibration(margins, margins > -99) == Calibration()
