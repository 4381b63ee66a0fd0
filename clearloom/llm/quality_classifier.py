"""Text quality classifier based on NBSVM (Wang and Manning, "Baselines and Bigrams", 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are scaled by their
naive Bayes log-count ratios, and a linear SVM is fitted by dual coordinate descent (Hsieh et al., 2008). Feature
extraction runs on the executors, training uses a bounded sample, and scoring requires no shuffle.
"""

from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from clearloom.llm.batches import (
    chain_hashes,
    hash_words,
    to_list_array,
    share,
    split_words,
    make_text_udf,
)
from clearloom.llm.calibration import Calibration, fit_calibration
from clearloom.sources.workspace import materialize

# The most significant bit of a feature index distinguishes shape features from word features.
FEATURE_BITS = 20
_CALIBRATION_FOLDS = 5

# Maps each byte to its word-shape class: lowercase or non-ASCII, uppercase, or digit. Other bytes map to themselves.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``2 ** FEATURE_BITS`` hashed features. Weights apply to the output of ``scaled_values``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration = Calibration()

    def margins(self, features: pa.ListArray) -> np.ndarray:
        feature_idx = features.flatten().to_numpy()
        doc_idx = pc.list_parent_indices(features).to_numpy()
        products = scaled_values(features, self.ratios) * self.weights[feature_idx]
        return np.bincount(doc_idx, products, len(features)) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 12_000_000,
    cost: float = 4.0,
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the full text of labelled documents.

    Null labels, conflicting labels and labels without a matching document are dropped, and rows are deduplicated.
    With no examples, every score is 0.5. With only one class, the model always predicts that class.

    Args:
        max_examples: maximum sample size. The labelled documents with the lowest ``doc_id`` hashes are selected.
        max_features: maximum total number of n-grams in the sample, which bounds memory use during training.
        cost: the SVM ``C`` parameter, which weights the hinge loss against the L2 penalty.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = (
        valid_labels.select("doc_id", "quality", xxhash64("doc_id").alias("turn"))
        .orderBy("turn")
        .limit(max_examples)
    )
    features_col = make_text_udf(extract_features, "array<int>")("text").alias(
        "features"
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("turn", "quality", features_col)
    )
    doc_hashes, feature_counts = _collect_columns(
        examples.groupBy("turn").agg(F.max(size("features")))
    )
    selected_hashes = doc_hashes.to_numpy()[
        np.cumsum(feature_counts.to_numpy(), dtype=np.int64) <= max_features
    ]
    within_limit = (
        col("turn") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    _, quality, features = _collect_columns(
        examples.filter(within_limit).groupBy("turn", "quality").agg(F.min("features"))
    )

    is_positive = quality.to_numpy() == 1
    is_train = np.arange(len(is_positive)) % _CALIBRATION_FOLDS > 0
    fold_model = fit_nbsvm(features.filter(is_train), is_positive[is_train], cost)
    calibration = fit_calibration(
        fold_model.margins(features.filter(~is_train)), is_positive[~is_train]
    )
    return replace(fit_nbsvm(features, is_positive, cost), calibration=calibration)


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the predicted probability that the full text has quality 1.

    A null or empty text has no features, so it is scored from the bias alone.
    """
    broadcast_model = share(spark, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.calibration(
                broadcast_model.value.margins(extract_features(texts))
            )
        )

    return make_text_udf(score_texts, "double")(text)


def extract_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct feature indices: hashed unigrams and bigrams of words and word shapes.

    A word shape encodes the classes of the first byte and last two bytes, and whether the word repeats the previous
    one. Shapes let the model detect all-caps text, markup and repetition even in out-of-vocabulary words.
    """
    words, doc_idx = split_words(texts)
    hashes = hash_words(pc.ascii_lower(words))
    same_doc = doc_idx[1:] == doc_idx[:-1]
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = same_doc & (hashes[1:] == hashes[:-1])

    lengths = pc.binary_length(words).to_numpy()
    ends = np.cumsum(lengths)
    word_bytes = np.frombuffer(
        pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b"")[
            0
        ].as_py(),
        np.uint8,
    )
    shapes = np.zeros(len(hashes), np.uint64)
    for offsets in (ends - lengths, ends - np.minimum(lengths, 2), ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[word_bytes[offsets]]

    keys = []
    for feature_type, unigrams in enumerate((hashes, chain_hashes(shapes, is_repeat))):
        bigrams = chain_hashes(unigrams[:-1], unigrams[1:])[same_doc]
        for ngrams, ngram_doc_idx in (
            (unigrams, doc_idx),
            (bigrams, doc_idx[1:][same_doc]),
        ):
            buckets = (ngrams >> np.uint64(65 - FEATURE_BITS)).astype(np.int64)
            keys.append(
                ngram_doc_idx << FEATURE_BITS
                | feature_type << FEATURE_BITS - 1
                | buckets
            )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    counts = np.bincount(distinct_keys >> FEATURE_BITS, minlength=len(texts))
    return to_list_array((distinct_keys % 2**FEATURE_BITS).astype(np.int32), counts)


def scaled_values(features: pa.ListArray, ratios: np.ndarray) -> np.ndarray:
    """Scale features by their log-count ratios, then L2-normalise each text's word and shape features separately."""
    feature_idx = features.flatten().to_numpy()
    block_idx = 2 * pc.list_parent_indices(features).to_numpy() + (
        feature_idx >> FEATURE_BITS - 1
    )
    values = ratios[feature_idx]
    return (
        values / np.sqrt(np.bincount(block_idx, values * values) + 1e-12)[block_idx]
    ).astype(np.float32)


def fit_nbsvm(
    features: pa.ListArray, is_positive: np.ndarray, cost: float
) -> QualityModel:
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(2**FEATURE_BITS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / (2 * (~is_positive).sum() + 1))),
        )
    ratios = log_count_ratios(features, is_positive)
    rows = [
        (
            features[row_idx].values.to_numpy(),
            scaled_values(features.slice(row_idx, 1), ratios),
        )
        for row_idx in range(len(features))
    ]
    weights, bias = dual_coordinate_descent(
        rows, len(ratios), np.where(is_positive, 1.0, -1.0), cost
    )
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def log_count_ratios(features: pa.ListArray, is_positive: np.ndarray) -> np.ndarray:
    """Return log(p / q) for each feature, or 0 for unseen features.

    p and q are the smoothed, normalised document frequencies in the positive and negative classes.
    """
    pos_freq, neg_freq = (
        np.bincount(
            features.filter(class_mask).flatten().to_numpy(), minlength=2**FEATURE_BITS
        )
        for class_mask in (is_positive, ~is_positive)
    )
    seen = pos_freq + neg_freq > 0
    # Smooth in proportion to class size so that rare features of the majority class do not count against it.
    smoothing = 1 / max(seen.sum(), 1)
    return np.log(
        (pos_freq / max(pos_freq.sum(), 1) + smoothing)
        / (neg_freq / max(neg_freq.sum(), 1) + smoothing)
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    num_features: int,
    labels: np.ndarray,
    cost: float,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise ``(|w|^2 + b^2) / 2 + cost * hinge loss`` on sparse (indices, values) rows."""
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row_idx in rng.permutation(len(rows)):
            (feature_idx, values), label = rows[row_idx], labels[row_idx]
            gradient = label * (weights[feature_idx] @ values + bias) - 1
            hessian_diag = float(values @ values) + 1
            if (
                step := min(max(duals[row_idx] - gradient / hessian_diag, 0), cost)
                - duals[row_idx]
            ):
                duals[row_idx] += step
                weights[feature_idx] += step * label * values
                bias += step * label
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < 0.02:
            break
    return weights, float(bias)


def _collect_columns(examples: DataFrame) -> list[pa.Array]:
    return [
        column.combine_chunks() for column in examples.toArrow().sort_by("turn").columns
    ]
