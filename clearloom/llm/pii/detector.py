"""PII detector training, and shuffle-free column functions for detection and redaction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from clearloom.llm.batches import make_text_udf
from clearloom.llm.calibration import Calibration, fit_calibration
from clearloom.llm.pii.boosting import Forest, fit_boosted_trees
from clearloom.llm.pii.candidates import (
    LEARNED_KINDS,
    TRIGGER,
    find_candidate_lines,
    describe,
    generate_candidates,
)
from clearloom.llm.pii.spans import (
    ARROW_SPANS,
    BASE_KINDS,
    SPANS_TYPE,
    Span,
    find_base_spans,
    redact,
)

_KIND_ORDER = {kind: index for index, kind in enumerate(BASE_KINDS + LEARNED_KINDS)}
_CALIBRATION_FOLDS = 4
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree PII classifier with a minimum redaction probability for each kind."""

    forest: Forest
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, text: str) -> list[Span]:
        """Return the rule-based spans, plus accepted candidates that those spans do not fully cover.

        Overlaps between candidates are resolved greedily, highest probability first.
        """
        lines = list(find_candidate_lines(text))
        spans = [span for line in lines for span in find_base_spans(text, *line)]
        base_mask = np.zeros(len(text), bool)
        selected_mask = np.zeros(len(text), bool)
        for _, start, end in spans:
            base_mask[start:end] = True
        candidates = [
            span
            for line in lines
            for span in generate_candidates(text, *line)
            if not base_mask[span.start : span.end].all()
        ]
        for _, span in sorted(self._accepted(text, candidates), reverse=True):
            if not selected_mask[span.start : span.end].any():
                selected_mask[span.start : span.end] = True
                spans.append(span)
        return sorted(spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))

    def _accepted(
        self, text: str, candidates: list[Span]
    ) -> Iterator[tuple[float, Span]]:
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[offset : offset + _CANDIDATE_BATCH_SIZE]
            probs = self.calibration(self.forest.margins(describe(text, batch)))
            yield from (
                (prob, span)
                for prob, span in zip(probs, batch)
                if prob >= self.thresholds[span.kind]
            )


def fit_detector(
    annotated: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> Detector:
    """Train a PII detector on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    Candidate generation and feature extraction run on the executors. The trees are fitted on 75% of a sample, and
    the remaining 25% is held out for probability calibration and threshold selection.

    Args:
        min_precision: target holdout precision. Each kind uses the lowest threshold, from 0.5 up, that reaches it.
        max_candidates: maximum size of the hash-based sample.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := [
                row
                for example in batch.to_pylist()
                for row in _label_candidates(**example)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    candidates = annotated.select(
        "text", "spans", xxhash64("text").alias("turn")
    ).mapInArrow(
        label_batches,
        "turn long, kind string, start long, personal boolean, features array<double>",
    )
    sample = candidates.orderBy("turn", "kind", "start").limit(max_candidates).toArrow()
    if len(sample) < _CALIBRATION_FOLDS:
        raise ValueError("the annotated texts hold too few candidates to learn from")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels, kinds = sample["personal"].to_numpy(), sample["kind"].to_numpy()
    is_holdout = np.arange(len(sample)) < len(sample) // _CALIBRATION_FOLDS

    forest = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        forest.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(margins, labels)
    thresholds = {
        kind: _select_threshold(
            calibration(margins[kinds == kind]), labels[kinds == kind], min_precision
        )
        for kind in LEARNED_KINDS
    }
    return Detector(forest, calibration, thresholds)


def find_personal_data(detector: Detector, text: Column | str = "text") -> Column:
    """Return the PII spans in the full text as (``kind``, ``start``, ``end``) structs, sorted by start, then kind.

    A null or empty text yields an empty array. Rule-based spans may overlap other spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [detector.find(text) if text else [] for text in _prefilter_texts(texts)],
            ARROW_SPANS,
        )

    return make_text_udf(find_spans, SPANS_TYPE).asNondeterministic()(text)


def redact_personal_data(detector: Detector, text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved."""

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and redact(text, detector.find(text))
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    return coalesce(make_text_udf(redact_texts, "string")(text), text)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, substituting None for those that do not match ``TRIGGER``."""
    match_mask = pc.match_substring_regex(texts, TRIGGER).to_numpy(zero_copy_only=False)
    return [
        text.as_py() if is_match else None for text, is_match in zip(texts, match_mask)
    ]


def _label_candidates(
    text: str | None, spans: list[dict] | None, turn: int
) -> Iterator[dict]:
    true_spans = {Span(**span) for span in spans or ()}
    candidates = [
        span
        for line in find_candidate_lines(text or "")
        for span in generate_candidates(text, *line)
    ]
    for span, features in zip(candidates, describe(text, candidates)):
        yield {
            "turn": turn,
            "kind": span.kind,
            "start": span.start,
            "personal": span in true_spans,
            "features": features,
        }


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, from 0.5 up, that reaches ``min_precision``, capped at ``min_precision``.

    If none does, fall back to ``min_precision`` itself, which assumes the probabilities are well calibrated.
    """
    for threshold in (0.5, *np.unique(probs[probs > 0.5])):
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return min(float(threshold), min_precision)
    return min_precision
