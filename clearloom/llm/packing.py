"""Pack tokenized documents into training sequences using multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    reduce,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clearloom.llm.batches import slice_by_size
from clearloom.llm.bpe.tokenizer import ENCODE_BATCH_BYTES, BpeTokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
    pool_bytes: int = ENCODE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into chunks and pack the chunks into sequences of at most ``capacity`` tokens.

    Each document is terminated with ``eos_id`` and split into as many full sequences as possible. The remainders
    are bin-packed into context windows. They are kept intact if the padding ratio of those windows is at most
    ``max_padding``; otherwise they are split at half the capacity, then a quarter, and so on. For prose, 0.05 is
    enough to keep them intact.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, each tokenized and packed
    independently. This single shuffle mixes adjacent documents and makes the result independent of input
    partitioning and task retries.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are all packed.
    Ties are broken by ``doc_id``. Other columns are ignored.

    Returns:
        One row per chunk, with ``doc_id``; ``start``, the token offset in the document; ``length``; ``ids``, as
        little-endian uint32 values; ``doc_tokens``; ``sequence_id``, unique but not consecutive; and ``offset``,
        the token offset in the sequence.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    pool_id = pmod(xxhash64("doc_id", "text"), math.ceil(total_bytes / pool_bytes))
    codec = tokenizer.codec

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for batch in _rebatch_pool(batches, 2 * pool_bytes):
            token_ids = codec.value.encode(batch["text"])
            chunks = _place(
                batch["doc_id"],
                token_ids,
                capacity,
                eos_id,
                max_padding,
                next_sequence_id,
            )
            next_sequence_id = pc.max(chunks["sequence_id"]).as_py() + 1
            yield chunks
        pa.default_memory_pool().release_unused()

    pooled = (
        texts.withColumn("pool", pool_id)
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, PIECE_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` is padded to ``capacity`` tokens unless ``n_tokens`` is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        reduce(ordered_ids, lit(b""), lambda a, b: concat(a, b)).alias("ids"),
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.withColumn(
        "ids", rpad("ids", 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> np.ndarray | None:
    """Return each item's window index, or None if packing would require too much padding.

    Starts at the lower bound on the number of windows and adds more until none exceeds the capacity.
    """
    num_windows = math.ceil(sum(lengths) / capacity)
    while (num_windows - 1) * capacity * (1 - max_padding) <= sum(lengths):
        assignments = balance(lengths, num_windows)
        overflow = np.maximum(np.bincount(assignments, lengths) - capacity, 0).sum()
        if not overflow:
            return assignments
        num_windows += math.ceil(overflow / capacity)
    return None


def balance(lengths: Sequence[int], num_windows: int) -> np.ndarray:
    """Balance items across windows using the largest differencing method and return each item's window index.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the heaviest windows of one with the lightest of the other, until one remains.
    A partition is stored as a heap of (load, representative item) that omits empty windows.
    """
    parents = list(range(len(lengths)))
    queue = [
        (-length, item, length, [(length, item)]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, partition_id, max_load, loads), (_, _, other_max, other_loads) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(loads) < len(other_loads):
            loads, other_loads = other_loads, loads
        max_load = max(max_load, other_max)
        overlap = range(len(loads) + len(other_loads) - num_windows)
        light = [heapq.heappop(loads) for _ in overlap]
        other_light = [heapq.heappop(other_loads) for _ in overlap]
        for (load, item), (other_load, other_item) in zip(light, reversed(other_light)):
            parents[other_item] = item
            other_loads.append((load + other_load, item))
            max_load = max(max_load, load + other_load)
        for window in other_loads:
            heapq.heappush(loads, window)
        min_load = loads[0][0] if len(loads) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, loads))
    roots = np.array(parents, np.int64)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return (np.cumsum(roots == np.arange(len(roots))) - 1)[roots]


def _rebatch_pool(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine a pool into one batch, or several if skew from duplicate rows pushes it past ``max_bytes``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_batches, remainder = slice_by_size(
            combined, pc.binary_length(combined["text"]), max_bytes
        )
        yield from full_batches
        pending = [remainder]
    yield from pending


def _split_and_pack(
    doc_tokens: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Split and pack documents, returning each chunk's document index, start, length and window in token order."""
    num_full = doc_tokens // capacity
    max_len = capacity
    while True:
        num_chunks = num_full + (doc_tokens % capacity + max_len - 1) // max_len
        doc_idx = np.repeat(np.arange(len(num_chunks)), num_chunks)
        rank = np.arange(len(doc_idx)) - (np.cumsum(num_chunks) - num_chunks)[doc_idx]
        is_full = rank < num_full[doc_idx]
        start = np.where(
            is_full,
            rank * capacity,
            num_full[doc_idx] * capacity + (rank - num_full[doc_idx]) * max_len,
        )
        length = np.where(
            is_full, capacity, np.minimum(doc_tokens[doc_idx] - start, max_len)
        )
        if (
            assignments := pack_windows(
                length[~is_full].tolist(), capacity, max_padding
            )
        ) is not None:
            window = np.cumsum(is_full) - 1
            window[~is_full] = is_full.sum() + assignments
            return doc_idx, start, length, window
        max_len //= 2


def _place(
    doc_ids: pa.Array,
    token_ids: pa.ListArray,
    capacity: int,
    eos_id: int,
    max_padding: float,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_counts = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype("<u4")
    doc_tokens = token_counts + 1
    doc_idx, start, length, window = _split_and_pack(doc_tokens, capacity, max_padding)

    order = np.argsort(window, kind="stable")
    batch_offset = np.cumsum(length[order]) - length[order]
    offset = np.empty_like(length)
    offset[order] = (
        batch_offset - batch_offset[np.searchsorted(window[order], window[order])]
    )

    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "ids": pa.array(
                [chunk.tobytes() for chunk in np.split(tokens, np.cumsum(length)[:-1])],
                pa.binary(),
            ),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": first_sequence_id + window,
            "offset": offset,
        }
    )
