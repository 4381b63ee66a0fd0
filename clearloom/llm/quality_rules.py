"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).

Each rule votes good, votes bad or abstains. Without any labels, expectation-maximisation estimates from their
agreement how often each rule is right on good and on bad documents. A document is then judged by its posterior
probability of being good, so one failed rule does not condemn it. Only built-in functions touch the texts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    col,
    concat,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from clearloom.sources.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# The model is fitted on the count of each pattern of votes, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
_MIN_WORDS_TO_VOTE = 30
_WINDOW_WORDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityRule:
    """Votes good if its measure is in ``good``, bad if it is outside ``tolerated``, and else or on null abstains.

    ``measure`` is a SQL expression over the columns of ``measure_texts``.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(col("n_words") < _MIN_WORDS_TO_VOTE, ABSTAIN)
            .when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    QualityRule("symbols", "n_symbols / n_words", (0, 0.05), (0, 0.1)),
    QualityRule("repeated_phrases", "n_repeat_words / n_words", (0, 0.25), (0, 0.5)),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", (0, 0.2), (0, 0.4)),
    QualityRule("word_length", "word_chars / n_words", (3.5, 7.5), (3, 10)),
    QualityRule("letterless_words", "n_letterless_words / n_words", (0, 0.1), (0, 0.2)),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.5)),
    QualityRule("letters", "n_letters / word_chars", (0.9, 1), (0.75, 1)),
    QualityRule("function_words", "n_short_words / n_words", (0.15, 0.6), (0.08, 0.9)),
    QualityRule("finished_lines", "n_finished_lines / n_lines", (0.5, 1), (0.12, 1)),
    QualityRule(
        "vocabulary", "n_distinct_words / sqrt(n_words)", (4, math.inf), (2.5, math.inf)
    ),
)


@dataclass(frozen=True)
class _BoundedEstimate:
    """Where an estimate starts and the range that it may take."""

    start: float
    lowest: float
    highest: float

    def updated(self, hits: float, trials: float, weight: float = 10) -> float:
        return min(
            max((hits + weight * self.start) / (trials + weight), self.lowest),
            self.highest,
        )


# A rule seldom fails a good text but sees only some kinds of junk. The ranges keep the classes from swapping, and
# keep a corpus without junk from being split along a single rule.
_ON_GOOD = _BoundedEstimate(0.95, 0.8, 0.99)
_ON_BAD = _BoundedEstimate(0.5, 0.2, 0.9)
_GOOD_SHARE = _BoundedEstimate(0.8, 0.01, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's votes are right on good and on bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> list[dict[int, float]]:
        """Per rule, what each vote adds to the log odds of being good."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        log_odds = lit(self.prior_log_odds())
        for place, weight in enumerate(self.weights()):
            vote = votes[place]
            log_odds += (
                when(vote == GOOD, weight[GOOD])
                .when(vote == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def assess_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept``, ``quality_probability`` and the rules' ``votes``.

    A text with under 50 words, or with over half of its words in repeated phrases, fails whatever the rules say.
    A null or empty text has counts of zero and so fails. A probability of exactly ``min_probability`` is kept.
    Every row is judged, also if repeated or without an id. Other columns are ignored.
    """
    return _apply_quality_rules(docs, ["doc_id"], rules, min_probability).select(
        "row.doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "quality_probability",
        "votes",
    )


def filter_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """The rows that ``assess_documents`` keeps, with all their columns. Texts are measured once and never shuffled."""
    return (
        _apply_quality_rules(docs, ["*"], rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    carried: Sequence[str],
    rules: Sequence[QualityRule],
    min_probability: float,
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    measured = materialize(
        compute_text_metrics(docs.select(struct(*carried).alias("row"), "text"))
    )
    voted = measured.withColumn("votes", array(*(rule.vote() for rule in rules)))
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(patterns, len(rules))
    words = col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    )
    judged = voted.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": model.probability(col("votes")),
        }
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], rule_count: int, max_steps: int = 200
) -> LabelModel:
    """Expectation-maximisation on the number of documents with each pattern of votes."""
    model = LabelModel(
        _GOOD_SHARE.start, (_ON_GOOD.start,) * rule_count, (_ON_BAD.start,) * rule_count
    )
    ordered = sorted(patterns.items())
    for _ in range(max_steps):
        weights, good_total = model.weights(), 0.0
        on_good, on_bad = (
            [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in weights]
            for _ in range(2)
        )
        for votes, count in ordered:
            log_odds = model.prior_log_odds() + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            good = count / (1 + math.exp(-log_odds))
            good_total += good
            for place, vote in enumerate(votes):
                on_good[place][vote] += good
                on_bad[place][vote] += count - good
        before = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
        model = LabelModel(
            _GOOD_SHARE.updated(good_total, sum(patterns.values())),
            tuple(
                _ON_GOOD.updated(tally[GOOD], tally[GOOD] + tally[BAD])
                for tally in on_good
            ),
            tuple(
                _ON_BAD.updated(tally[BAD], tally[GOOD] + tally[BAD])
                for tally in on_bad
            ),
        )
        if (
            math.dist(
                before,
                (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad),
            )
            < 1e-6
        ):
            break
    return model


def compute_text_metrics(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that rules use. Words are the runs between ASCII white space."""
    spaced = col("spaced")
    words = col("words")
    lines = col("lines")
    # With a plain space around every word, splitting needs no regular expression and patterns need no look-behind.
    respaced = concat(lit(" "), "text", lit(" "))
    for blank in "\t\n\v\f\r":
        respaced = replace(respaced, lit(blank), lit(" "))
    parts = (
        rows.fillna("", ["text"])
        .withColumn("spaced", respaced)
        .withColumn("words", array_remove(split(spaced, " "), ""))
        .withColumn("windows", _sorted_windows(words))
        .withColumn("lines", regexp_extract_all("text", lit(r"(?md)^[^\S\n]*+\S.*"), 0))
    )

    def matches(pattern: str) -> Column:
        return regexp_count(spaced, lit(pattern))

    def characters(pattern: str) -> Column:
        return length(spaced) - length(regexp_replace(spaced, pattern, ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(lines, lambda line: right(line, lit(4)).rlike("[.!?…。！？]"))
        ),
        "n_letters": characters(r"[\p{L}\p{M}]+"),
        "n_capitals": characters(r"\p{Lu}+"),
        "n_letterless_words": matches(r" [^ \p{L}]++(?= )"),
        "n_short_words": matches(r" \p{L}{1,3}+(?= )"),
        "n_distinct_words": size(array_distinct(words)),
    }
    measures = (count.cast("long").alias(name) for name, count in counts.items())
    return parts.select(*rows.drop("text").columns, *measures)


def _sorted_windows(words: Column) -> Column:
    """The three-word windows with their start, sorted so that equal ones are neighbours."""
    count = greatest(size(words) - 2, lit(0))
    columns = (
        F.slice(words, place, count).alias(name)
        for place, name in enumerate(_WINDOW_WORDS, 1)
    )
    return sort_array(
        arrays_zip(*columns, F.slice(sequence(lit(0), count), 1, count).alias("start"))
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def equal(one: Column, other: Column) -> Column:
        return reduce(
            and_, (one[name] == other[name] for name in reversed(_WINDOW_WORDS))
        )

    def is_repeated(window: Column, place: Column) -> Column:
        return equal(window, get(windows, place - 1)) | equal(
            window, get(windows, place + 1)
        )

    covered = transform(
        F.filter(windows, is_repeated)["start"],
        lambda start: array(start, start + 1, start + 2),
    )
    return size(array_distinct(flatten(covered)))
