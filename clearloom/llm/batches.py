"""Helpers for processing Arrow batches of text in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20
_ROW_BYTES = 64
_MAX_NEW_WORDS = 2**14
_SLOTS_PER_WORD = 8


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``.

    Texts are never split across slices, and nulls are passed as empty strings.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(
                batch, pc.binary_length(batch), slice_bytes
            ):
                yield func(batch_slice.cast(pa.string()).fill_null(""))

    return arrow_udf(apply, return_type)


def slice_by_size(
    rows: pa.Array, sizes: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield contiguous slices of whole rows whose sizes sum to about ``slice_size``.

    Unused memory is released to the OS after each slice, since Python workers are reused across tasks.
    """
    cumulative_sizes = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // slice_size)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(rows)]):
        yield rows.slice(start, end - start)
        pa.default_memory_pool().release_unused()


class _PickledByValue:
    """A cloudpickle wrapper that unpickles as the wrapped object. Plain broadcasts pickle classes by reference."""

    def __init__(self, value: object) -> None:
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with the source row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    return _hash_each_word(encoded.dictionary)[encoded.indices.to_numpy()]


def _hash_each_word(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def chain_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next element, using the SplitMix64 constants."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + next_hashes
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class WordCache:
    """Caches one function's results for the first ``capacity`` distinct words, which include the frequent ones.

    Each word is hashed to a slot and compared with the cached key, so lookup cost is independent of cache size.
    Words left uncached by a collision or a full cache are computed once per call, which affects only performance.
    """

    def __init__(self, result_type: pa.DataType, capacity: int) -> None:
        self._capacity = capacity
        # Empty slots point to entry 0, a null sentinel that matches no word.
        self._words = pa.nulls(1, pa.string())
        self._results = pa.nulls(1, result_type)

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(_SLOTS_PER_WORD * self._capacity, np.int32)

    def __call__(
        self, func: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        encoded = words.dictionary_encode()
        slots = _hash_each_word(encoded.dictionary) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), encoded.dictionary).fill_null(
            True
        )
        misses = np.flatnonzero(is_miss)
        new_words = encoded.dictionary.filter(is_miss)
        insertable = misses[entries[misses] == 0]
        entries[misses] = len(self._words) + np.arange(len(misses))

        computed = [
            func(new_words.slice(start, _MAX_NEW_WORDS))
            for start in range(0, len(misses), _MAX_NEW_WORDS)
        ]
        results = (
            pa.concat_arrays([self._results, *computed]) if computed else self._results
        )
        if computed and len(results) <= self._capacity + 1:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
            self._slots[slots[insertable]] = entries[insertable]
        return results.take(entries).take(encoded.indices)
