import random
from collections import Counter

import pytest

from clearloom.llm import jobs
from clearloom.llm.quality_rules import (
    ABSTAIN,
    BAD,
    BASE_COUNTS,
    GOOD,
    assess_documents,
    filter_documents,
    fit_label_model,
)
from clearloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    junk,
    prose,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀#",
        "\n",
        "\n",
        " ",
        " ",
        " ",
        "\r",
        "\v",
        "\x85",
        "\u2028",
        "<|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "w " * 100_000,
        "y" * 300_000,
        prose(1, 50_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows_by_id = collect_by_key(assess_documents(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row, counts = rows_by_id[doc_id], compute_expected_counts(text)
        assert [row[name] for name in BASE_COUNTS] == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(2)
    accuracy_on_good = (0.97, 0.9, 0.85, 0.95, 0.82)
    accuracy_on_bad = (0.8, 0.4, 0.7, 0.3, 0.85)
    pattern_counts = Counter()
    for _ in range(40_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


@pytest.mark.parametrize("junk_count", [0, 4, 60])
def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark, junk_count):
    single_failure_texts = [prose(seed) + "\nThe end." * 8 for seed in range(4)]
    texts = [
        *single_failure_texts,
        *map(prose, range(100)),
        *map(junk, range(junk_count)),
    ]
    rows_by_id = collect_by_key(assess_documents(documents(spark, texts)))
    assert rows_by_id[0]["votes"].count(BAD) == 1
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row["kept"]) == list(
        range(104)
    )


def test_filter_preserves_schema_duplicates_and_null_ids(spark):
    docs_df = documents(
        spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)]
    )
    filtered_df = filter_documents(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        docs_df.filter("text IS NOT NULL").collect()
    )
    assert filter_documents(documents(spark, [])).collect() == []


def test_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    verdicts_df = jobs.quality_rule_verdicts(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    rows = verdicts_df.filter("n_words >= 50").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.99 * len(rows)
