import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clearloom.llm import jobs
from clearloom.llm.bpe.tokenizer import DEFAULT_VOCABULARY, BpeTokenizer
from clearloom.llm.packing import (
    assemble_sequences,
    balance,
    pack_windows,
    pack_documents,
)
from clearloom.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BpeTokenizer(spark)


def assert_valid_packing(chunks, texts, capacity, checksum):
    """Assert that chunks cover their documents and sequences without gaps or overlaps, and return the padding ratio."""
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    token_ids = {
        doc_id: [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        doc_lengths[chunk.doc_id] += chunk.length
        assert checksum(chunk) == zlib.crc32(
            np.array(token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_karmarkar_karp_on_textbook_example():
    lengths = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(balance(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(balance(lengths, 3), lengths)) == [8, 11, 11]


@given(st.integers(0, 10**6), st.integers(1, 25), st.integers(1, 7))
def test_sparse_karmarkar_karp_matches_dense_reference(seed, num_items, num_windows):
    lengths = np.random.default_rng(seed).integers(1, 10**12, num_items).tolist()
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(np.bincount(balance(lengths, num_windows), lengths, num_windows))
        == partitions[0]
    )


def test_adds_windows_until_all_items_fit():
    assert len(set(pack_windows([6, 6, 6], capacity=10, max_padding=1))) == 3
    assert pack_windows([6] * 30, capacity=10, max_padding=0.1) is None
    assert len(pack_windows([], capacity=10, max_padding=0)) == 0


def test_packing_is_independent_of_row_order_and_partitioning(spark, tokenizer):
    texts = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 30_000),
                *(prose(seed, seed) for seed in range(150)),
            ]
        ),
        (None, "no id"),
    ]
    chunks = pack_documents(
        documents(spark, texts), tokenizer, capacity=64, pool_bytes=50_000
    ).collect()
    assert (
        assert_valid_packing(chunks, texts, 64, lambda chunk: zlib.crc32(chunk.ids))
        < 0.02
    )
    repacked_df = pack_documents(
        documents(spark, texts[::-1]).coalesce(1),
        tokenizer,
        capacity=64,
        pool_bytes=50_000,
    )
    assert sorted(map(str, repacked_df.collect())) == sorted(map(str, chunks))


def test_many_duplicate_rows_are_packed_at_unique_positions(spark, tokenizer):
    chunks_df = pack_documents(
        documents(spark, [(7, "one two")] * 300),
        tokenizer,
        capacity=16,
        pool_bytes=1000,
    )
    assert (
        len({(chunk.sequence_id, chunk.offset) for chunk in chunks_df.collect()})
        == chunks_df.count()
    )
    assert chunks_df.groupBy().sum("length").first()[0] == 900


def test_sequences_are_padded_unless_length_is_power_of_two(spark, tokenizer):
    def assemble_token_ids(*texts):
        (row,) = assemble_sequences(
            pack_documents(documents(spark, texts), tokenizer, 8), 8, pad_id=9
        ).collect()
        return np.frombuffer(row.ids, "<u4").tolist()

    assert assemble_token_ids("a", "b") == [320, 1, 321, 1]
    assert assemble_token_ids("a", None) == [320, 1, 1, 9, 9, 9, 9, 9]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_sample_corpus_has_low_padding_ratio(spark, sample_dir):
    texts = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        assert_valid_packing(
            jobs.packed_sequences(spark, sample_dir).collect(),
            texts,
            2048,
            lambda chunk: chunk.ids_crc32,
        )
        < 0.012
    )
