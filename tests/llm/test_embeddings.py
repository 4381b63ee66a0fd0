import numpy as np
import pyarrow as pa
import pytest

from clearloom.llm.embeddings.buckets import bandings_by_size
from clearloom.llm.embeddings.codes import Codes, encode, random_rotation
from clearloom.llm.embeddings.dedup import SearchConfig, find_embedding_duplicates
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def collect_embedding_links(spark, rows, search=SearchConfig()):
    vectors_df = with_conflicting_columns(
        create_small_table(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )
    return sorted(
        map(tuple, find_embedding_duplicates(vectors_df, search).collect()),
        key=lambda row: row[0] or 0,
    )


def quantize_vectors(unit_vectors, seed):
    return Codes.of(
        pa.table(
            encode(
                unit_vectors @ random_rotation(unit_vectors.shape[1], seed),
                np.arange(len(unit_vectors)) + 9 * seed,
            )
        )
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(block_rows=100), SearchConfig(block_rows=60, bucket_rows=10)],
)
def test_duplicates_match_brute_force(spark, search):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(60, 24))
    vectors = centroids[
        np.append(np.zeros(150, int), rng.integers(60, size=250))
    ] + rng.normal(0, 0.28, (400, 24))
    vectors = np.vstack([vectors, np.tile(vectors[0], (130, 1)), 3 * vectors[200:210]])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]
    assert (
        collect_embedding_links(
            spark,
            zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()),
            search,
        )
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    invalid_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 1)
    ]
    invalid_rows += [(13, [1.0, 2.0], None), (14, [1.0, 2.0], None)]
    valid_rows = [
        (20, [1e300, 2e300], 1),
        (21, [1e-300, 2e-300], 1),
        (22, [1.0, 2.0, 0.0], 1),
        *[(23, [5.0], 1)] * 2,
    ]
    assert collect_embedding_links(
        spark, [(None, [1.0, 2.0], 1), *invalid_rows, *valid_rows]
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(1, 15)),
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_embedding_links(spark, []) == []


def test_similarity_estimates_are_unbiased_and_within_error_bound():
    pair = np.zeros((2, 16))
    pair[:, :2] = [[1, 0], [0.93, np.sqrt(1 - 0.93**2)]]
    trials = [quantize_vectors(pair, seed) for seed in range(1000)]
    assert np.mean([codes.estimates(codes)[0, 1] for codes in trials]) == pytest.approx(
        0.93, abs=0.003
    )
    assert (
        np.mean([codes.may_reach(codes, 0.93, miss=0.05)[0, 1] for codes in trials])
        >= 0.94
    )


def test_unrelated_vectors_are_pruned_from_candidates():
    vectors = np.random.default_rng(7).normal(size=(500, 64))
    codes = quantize_vectors(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    )
    assert codes.may_reach(codes, 0.93, 1e-6).sum() == 500


def test_banding_limits_candidate_pair_rate_for_billion_row_label():
    bandings = bandings_by_size(0.93, SearchConfig.miss, SearchConfig.bucket_rows)
    assert bandings[8] == (0, 1)
    assert bandings[30].tables / 2 ** bandings[30].bits < 1e-4
