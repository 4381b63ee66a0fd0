import hashlib
import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clearloom.llm import jobs
from clearloom.llm.batches import WordCache
from clearloom.llm.bpe.codec import Codec
from clearloom.llm.bpe.merging import TOMBSTONE, Merges, merge_words
from clearloom.llm.bpe.tokenizer import BpeTokenizer
from clearloom.llm.tables import read_corpus_table
from clearloom.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, documents, prose

FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
    + [" ", "  ", "\n", "'s", "'LL", "ΟΔΟΣ", "e\u0301", "İ", "12", "\x1c"]
)
TEXTS = st.lists(
    FRAGMENTS
    | st.text(max_size=6)
    | st.text(st.characters(max_codepoint=0x260), max_size=9)
).map("".join)


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_encode_and_decode_match_reference_tokenizer(name):
    codec = Codec(vocabulary(name).read_text())
    reference = Tokenizer.from_file(str(vocabulary(name)))

    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.to_pylist() == expected
        assert codec.decode(ids).to_pylist() == [
            reference.decode(row, skip_special_tokens=False) for row in expected
        ]

    assert_matches_reference(
        [f"a{chr(codepoint)}B {chr(codepoint)}!" for codepoint in range(0x300)]
    )
    assert_matches_reference(
        ["ab" * 5000, "x" * 4097, *(prose(seed).replace(" ", "") for seed in range(12))]
    )
    settings(max_examples=150, deadline=None)(
        given(st.lists(TEXTS, max_size=5))(assert_matches_reference)
    )()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=40),
    st.permutations(range(6)),
)
def test_merges_leftmost_lowest_rank_pair_first(words, rule_order):
    rules = [
        [(0, 0, 3), (0, 1, 4), (3, 1, 5), (1, 2, 6), (3, 3, 7), (4, 6, 8)][index]
        for index in rule_order
    ]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    expected = []
    for word in map(list, words):
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, index = min(candidates)
            word[index : index + 2] = [rules[rank][2]]
        expected += word
    lengths = np.array([len(word) for word in words], np.int64)
    merged = merge_words(np.array(sum(words, []), np.int64), lengths, Merges(rules))
    assert merged[merged != TOMBSTONE].tolist() == expected


def test_byte_level_round_trip_is_lossless(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 200_000)]
    tokenizer = BpeTokenizer(spark, str(vocabulary("byte_bpe_50k")))
    rows_by_id = collect_by_key(
        documents(spark, texts).select(
            "doc_id", tokenizer.decode(tokenizer.encode("text")).alias("again")
        )
    )
    assert [rows_by_id[doc_id]["again"] for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []

    edge_case_df = create_small_table(
        spark, [(None,), ([],), ([64, None, -5, 10**7, 65],)], "ids array<int>"
    )
    assert [
        text for (text,) in edge_case_df.select(tokenizer.decode("ids")).collect()
    ] == ["", "", "ab"]


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(str(vocabulary("word_bpe_49k")))
    digests_by_id = collect_by_key(jobs.token_digests(spark, sample_dir))
    for doc_id, document in collect_by_key(
        read_corpus_table(spark, sample_dir, "documents")
    ).items():
        ids = reference.encode(document["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        assert [*digests_by_id[doc_id].values()] == [
            doc_id,
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(vocabulary("byte_bpe_50k").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="supported"):
        Codec(json.dumps(config))


def test_full_cache_returns_correct_results():
    cache = WordCache(pa.string(), capacity=3)
    for words in (["a", "b", "a"], ["c", "d", "b", "e"], [], ["e", "a"]):
        assert cache(pc.utf8_upper, pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=4))), st.integers(1, 12))
def test_cache_handles_hash_collisions(batches, capacity):
    cache = WordCache(pa.string(), capacity)
    for words in batches:
        assert cache(pc.utf8_upper, pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_cached_words_are_not_recomputed():
    cache = WordCache(pa.string(), capacity=1000)
    computed = []

    def compute(words):
        computed.extend(words.to_pylist())
        return words

    for words in (["a", "", "b", "a"], ["b", "c", ""], ["c", "a"]):
        cache(compute, pa.array(words))
    assert computed == ["a", "", "b", "c"]


def test_vectorized_rank_lookup_matches_scalar_lookup():
    rng = np.random.default_rng(2)
    rules = rng.integers(0, 50_000, (100_000, 3))
    merges = Merges(rules.tolist())
    pairs = np.vstack([rules[:, :2], rng.integers(TOMBSTONE, 99, (10_000, 2))])
    assert merges.ranks(pairs[:, 0], pairs[:, 1]).tolist() == [
        merges.rank(*pair) for pair in pairs.tolist()
    ]
