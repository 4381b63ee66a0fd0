import math

import pyarrow as pa
import pytest

from clearloom.llm import jobs
from clearloom.llm.language_id import fit_language_model, identify_language
from clearloom.llm.tables import read_corpus_table
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import collect_by_key, documents, with_conflicting_columns

TRAINING_ROWS = [
    ("aa", "Mama mama, papa mamba!"),
    ("aa", "mama nana"),
    ("bb", "zizi Ziži papa"),
    (None, "qq"),
    ("cc", None),
]


def train_model(spark, rows, **options):
    return fit_language_model(
        with_conflicting_columns(
            create_small_table(spark, rows, "lang string, text string")
        ),
        **options,
    )


def predict_languages(spark, model, texts):
    rows_by_id = collect_by_key(
        documents(spark, texts).select(
            "doc_id", identify_language(spark, model).alias("guess")
        )
    )
    return [tuple(rows_by_id[doc_id]["guess"].values()) for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, TRAINING_ROWS)


def test_known_word_is_scored_by_log_frequency(model):
    ((aa_score, bb_score),) = model.score_words(pa.array(["papa"]))
    assert model.languages == ("aa", "bb")
    assert bb_score - aa_score == pytest.approx(math.log((1 / 3) / (1 / 6)), abs=1e-5)


def test_unseen_word_backs_off_to_longest_known_ngrams(model):
    fourgram_scores, bigram_scores, unigram_scores, unknown_scores = model.score_words(
        pa.array(["mambzzzzzz", "xižx", "xnx", "xx"])
    )
    assert fourgram_scores[0] > 0 == fourgram_scores[1]
    assert bigram_scores[1] > 0 == bigram_scores[0]
    assert unigram_scores[0] > 0 == unigram_scores[1]
    assert not unknown_scores.any()


def test_handles_edge_case_texts(spark, model):
    long_texts = ["zi" * 200_000, "zizi " * 10 + "mama " * 90_000]
    predictions = predict_languages(
        spark, model, [None, "", "12 - 34!", "日本語", "ZIŽI", *long_texts]
    )
    assert predictions[:4] == [("und", 0), ("und", 0), ("und", 0), ("aa", 0.5)]
    assert [lang for lang, score in predictions[4:] if 0.5 < score <= 1] == [
        "bb",
        "bb",
        "aa",
    ]
    assert predict_languages(spark, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    assert (
        predict_languages(spark, train_model(spark, []), ["mama", None])
        == [("und", 0)] * 2
    )


def test_model_size_respects_max_entries(spark):
    bounded_model = train_model(
        spark, [*TRAINING_ROWS, *TRAINING_ROWS, ("bb", "zi" * 100_000)], max_entries=40
    )
    assert (
        0
        < sum(
            len(feature_table.languages.flatten())
            for feature_table in bounded_model.features
        )
        <= 40
    )
    assert [
        lang for lang, _ in predict_languages(spark, bounded_model, ["nana", "ziz"])
    ] == ["aa", "bb"]


def test_held_out_accuracy(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        jobs.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows)
