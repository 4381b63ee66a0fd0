import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, when

from clearloom.llm import jaccard_join, skew
from clearloom.llm.components import connected_components
from clearloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    prose,
    find_connected_components,
    split_words,
)


def brute_force_clusters(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in components.items()
    ]


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.7)])
def test_components_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWords",
        "words two",
        *map(prose, range(20)),
    ]
    texts += [
        make_near_duplicate(prose(1), rng.randrange(5), seed) for seed in range(150)
    ]
    texts += [make_near_duplicate(prose(99), 2, seed) for seed in range(40)]
    texts += [prose(2, 200) + " " + prose(100 + seed, seed) for seed in range(0, 60, 2)]
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrstuv", k=rng.randint(3, 12)))
        for _ in range(300)
    ]
    texts += [
        " ".join(map(str, range(count + width - 1)))
        for count in (100, 90, 80, 72, 50, 35)
    ]
    texts += [prose(3, 30_000), make_near_duplicate(prose(3, 30_000), 50, 0), prose(4)]
    for seed in range(25):
        texts.append(make_near_duplicate(texts[-1], 1, seed))
    rng.shuffle(texts)
    result_df = jaccard_components(documents(spark, texts), width, threshold)
    assert sorted(map(tuple, result_df.collect())) == brute_force_clusters(
        texts, width, threshold
    )


def test_finds_matches_across_blocks_of_hot_shingle(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_HOLDERS", 3)
    rng = random.Random(9)
    texts = [" ".join(rng.sample("abcdefghijklmnop", 9)) for _ in range(200)]
    expected = brute_force_clusters(texts, 1, 0.8)
    assert 50 < len({root for *_, root in expected}) < 150
    assert (
        sorted(
            map(tuple, jaccard_components(documents(spark, texts), 1, 0.8).collect())
        )
        == expected
    )


def test_keeps_one_row_per_cluster_without_broadcasting_ids(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", 0)
    rows = [
        (5, prose(1)),
        (3, make_near_duplicate(prose(1), 1, 1)),
        (8, prose(2)),
        (8, prose(2)),
        (None, prose(2)),
    ]
    docs_df = documents(spark, [*rows, (1, ""), (2, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        8,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, []), threshold=1).collect() == []


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(create_small_table(spark, edges, "a long, b long"))
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in components.items() if pair[0] != pair[1]
    )


def test_skew_aware_lookup_matches_regular_join(spark):
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 300, 0).when(col("id") < 890, col("id") % 50)
    )
    lookup_df = skewed_df.groupBy("key").count().filter("key <> 7")
    for how in ("inner", "left"):
        result_df = skew.skew_aware_lookup(skewed_df, lookup_df, "key", "count", how)
        assert (
            result_df.orderBy("id").collect()
            == skewed_df.join(lookup_df, "key", how).orderBy("id").collect()
        )
