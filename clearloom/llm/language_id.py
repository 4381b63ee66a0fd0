"""Language identification by word-first backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log relative frequency in each language. An out-of-vocabulary
word gets the mean score of its longest character n-grams found in any language, backing off to shorter n-grams
down to unigrams. The predicted language is the one with the highest total score over all words in the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
)

from clearloom.llm.batches import share, split_words, make_text_udf
from clearloom.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000
# N-gram features are indexed by their length in characters; whole-word features use this index.
_WORD_FEATURE_INDEX = 0
# A feature missing from a language scores this far below the rarest feature of the same kind in any language.
_PENALTY = math.log(10)


@dataclass(frozen=True)
class _Features:
    """Index from each feature in ``names`` to its languages and gains (log frequency above the penalty score)."""

    names: pa.Array
    languages: pa.ListArray
    gains: pa.ListArray

    def mean_gains(
        self, names: pa.Array, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if it has none."""
        indices = pc.index_in(names, self.names)
        word_indices = word_indices[indices.is_valid().to_numpy(zero_copy_only=False)]
        indices = indices.drop_null()
        languages = self.languages.take(indices)
        bins = (
            word_indices[pc.list_parent_indices(languages).to_numpy()] * shape[1]
            + languages.flatten().to_numpy()
        )
        totals = np.bincount(
            bins, self.gains.take(indices).flatten().to_numpy(), shape[0] * shape[1]
        )
        return (
            totals.reshape(shape)
            / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: language labels in descending order of training word count.
        features: feature indexes by n-gram length, with whole words at index 0.
    """

    languages: tuple[str, ...]
    features: tuple[_Features, ...]

    def score_words(self, words: pa.Array) -> np.ndarray:
        shape = len(words), len(self.languages)
        scores = self.features[_WORD_FEATURE_INDEX].mean_gains(
            words, np.arange(len(words)), shape
        )
        for length in range(len(self.features) - 1, 0, -1):
            unseen = np.flatnonzero(~scores.any(axis=1))
            if len(unseen):
                ngrams, word_indices = _extract_char_ngrams(words.take(unseen), length)
                scores[unseen] = self.features[length].mean_gains(
                    ngrams, word_indices, (len(unseen), shape[1])
                )
        return scores

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` and ``score`` for texts already normalized to space-separated words."""
        words, text_indices = split_words(texts)
        word_counts = np.bincount(text_indices, minlength=len(texts))
        label_indices = np.zeros(len(texts), np.int64)
        confidence = np.zeros(len(texts))
        if self.languages:
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            language_scores = np.ascontiguousarray(
                self.score_words(encoded.dictionary).T
            )
            totals = np.array(
                [
                    np.bincount(text_indices, scores[word_ids], len(texts))
                    for scores in language_scores
                ]
            )
            # Words in a text are highly correlated, so assume evidence grows with the square root of the word count.
            logits = (totals - totals.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
            label_indices = np.where(word_counts > 0, totals.argmax(axis=0) + 1, 0)
            confidence = np.where(word_counts > 0, 1 / np.exp(logits).sum(axis=0), 0)
        labels = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, max_ngram: int = 4, max_entries: int = 5_000_000
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of rows that have a ``lang`` and a ``text`` with letters.

    Args:
        max_entries: the model size limit, split equally across languages and feature lengths and enforced through
            a minimum feature frequency. Rarer words are still scored by backoff.
    """
    word_counts = materialize(
        docs.filter(col("lang").isNotNull())
        .select("lang", explode(_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    features_by_length = array(
        array("word"),
        *(_ngrams_column(col("word"), n) for n in range(1, max_ngram + 1)),
    )
    feature_counts = materialize(
        word_counts.select(
            "lang", "count", posexplode(features_by_length).alias("length", "names")
        )
        .select("lang", "count", "length", explode("names").alias("name"))
        .groupBy("lang", "length", "name")
        .agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        feature_counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    )
    top_languages = (
        totals.filter(col("length") == _WORD_FEATURE_INDEX)
        .orderBy(desc("total"), "lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(top_languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(row.lang for row in top_languages)

    frequent_features = (
        feature_counts.join(broadcast(totals), ["lang", "length"])
        .select(
            "length", "name", "lang", (col("count") / col("total")).alias("frequency")
        )
        .filter(col("frequency") >= len(languages) * (max_ngram + 1) / max_entries)
        .toArrow()
    )
    entries_by_length = (
        frequent_features.filter(pc.field("length") == n) for n in range(max_ngram + 1)
    )
    return LanguageModel(
        languages,
        tuple(
            _build_feature_index(entries, languages) for entries in entries_by_length
        ),
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the predicted ``lang`` and its ``score`` (0 to 1) for the full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    Ties, such as for a script not seen in training, resolve to the language with the most training words.
    """
    shared_model = share(spark, model)
    predict_udf = make_text_udf(
        lambda texts: shared_model.value.predict(texts),
        "lang string, score double",
        2 * 2**20,
    )
    return predict_udf(array_join(_words(text), " "))


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{M}]*"), 0)


def _ngrams_column(word: Column, length: int) -> Column:
    """Return a word's character n-grams, padding the word with a space on each side if ``length`` is above 1."""
    padded = concat(lit(" "), word, lit(" ")) if length > 1 else word
    return regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."), 1)


def _extract_char_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the same n-grams as ``_ngrams_column`` for an Arrow array of words, and each n-gram's word index."""
    padded = pc.binary_join_element_wise(" ", words, " ", "") if length > 1 else words
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    end_word_indices = word_indices[length - 1 :]
    starts = np.flatnonzero(word_indices[: len(end_word_indices)] == end_word_indices)
    ngrams = (
        code_points[starts[:, None] + np.arange(length)].view(f"<U{length}").ravel()
    )
    return (
        pa.chunked_array(pa.array(ngrams, pa.string())).combine_chunks(),
        word_indices[starts],
    )


def _build_feature_index(entries: pa.Table, languages: tuple[str, ...]) -> _Features:
    log_frequencies = np.log(entries["frequency"].to_numpy())
    columns = {
        "name": entries["name"],
        "language": pc.index_in(entries["lang"], pa.array(languages, pa.string())),
        "gain": (log_frequencies - log_frequencies.min(initial=0) + _PENALTY).astype(
            np.float32
        ),
    }
    grouped = (
        pa.table(columns)
        .group_by("name", use_threads=False)
        .aggregate([("language", "list"), ("gain", "list")])
    )
    return _Features(
        *(
            grouped[name].combine_chunks()
            for name in ("name", "language_list", "gain_list")
        )
    )
