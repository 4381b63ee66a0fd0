"""BPE merging using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal
node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves and their paths to the root, so a word of n symbols takes O(n log n).
"""

from collections.abc import Sequence

import numpy as np

TOMBSTONE = -1

# With fewer words of the same width, vectorization overhead outweighs the speedup.
_MIN_BATCH_WORDS = 8
_LEAVES_PER_BATCH = 2**16
_DIRECTORY_BITS = 18
# Multiplicative hashing spreads pairs evenly over 64 bits; an odd multiplier guarantees no collisions.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Merges:
    """Lookup table for BPE merge rules, given as (left ID, right ID, merged ID) in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.none = len(rules)
        self.results = np.array([merged for _, _, merged in rules], np.int64)
        self._rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        keys = np.append(
            np.array([*self._rank_by_pair], np.uint64) * _HASH_MULTIPLIER,
            np.uint64(2**64 - 1),
        )
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = (
            keys[order],
            np.array([*self._rank_by_pair.values(), self.none])[order],
        )
        bucket_starts = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, self.none)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Sorted keys are indexed by their high bits, so few need a binary search."""
        keys = (left << 32 | right).view(np.uint64) * _HASH_MULTIPLIER
        positions = self._directory[
            (keys >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        needs_search = self._keys[positions] < keys
        positions[needs_search] = np.searchsorted(self._keys, keys[needs_search])
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], self.none
        )


def merge_words(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply merges within consecutive words of the given lengths.

    A symbol merged into its left neighbour is replaced with ``TOMBSTONE``.
    """
    merged = symbols.copy()
    starts = np.cumsum(lengths) - lengths
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for depth in range(1, depths.max(initial=0) + 1):
        word_indices, columns = np.flatnonzero(depths == depth), np.arange(2**depth)
        batch_size = max(_LEAVES_PER_BATCH >> depth, 1)
        for batch in (
            word_indices[start : start + batch_size]
            for start in range(0, len(word_indices), batch_size)
        ):
            valid_mask = columns < lengths[batch, None]
            positions = (starts[batch, None] + columns)[valid_mask]
            padded = np.full(valid_mask.shape, TOMBSTONE, np.int64)
            padded[valid_mask] = symbols[positions]
            if len(batch) < _MIN_BATCH_WORDS:
                padded = np.array([_merge_word(row, merges) for row in padded.tolist()])
            else:
                padded = _merge_batch(padded, merges)
            merged[positions] = padded[valid_mask]
    return merged


def _merge_word(word: list[int], merges: Merges) -> list[int]:
    """Apply merges to a single word, padded with ``TOMBSTONE`` to a power-of-two length."""
    width = len(word)
    symbols = [*word, TOMBSTONE]
    next_pos = list(range(1, width + 2))
    prev_pos = [0, *range(width)]
    tree = [0] * width + [
        merges.rank(symbols[pos], symbols[pos + 1]) * width + pos
        for pos in range(width)
    ]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < merges.none * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.results[rank]), TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, prev_pos[left]):
            node = width + pos
            min_key = merges.rank(symbols[pos], symbols[next_pos[pos]]) * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node // 2, min(min_key, tree[node ^ 1])
    return symbols[:width]


def _merge_batch(words: np.ndarray, merges: Merges) -> np.ndarray:
    """Vectorized ``_merge_word`` for words of equal width, one per row. Each pass applies one merge per word."""
    num_words, width = words.shape
    symbols = np.pad(words, ((0, 0), (0, 1)), constant_values=TOMBSTONE)
    tree = np.zeros((num_words, 2 * width), np.int64)
    tree[:, width:] = merges.ranks(symbols[:, :-1], symbols[:, 1:]) * width + np.arange(
        width
    )
    for level in (width >> shift for shift in range(1, width.bit_length())):
        children = tree[:, 2 * level : 4 * level]
        tree[:, level : 2 * level] = np.minimum(children[:, 0::2], children[:, 1::2])

    next_pos = np.tile(np.arange(1, width + 2), num_words)
    prev_pos = np.tile(np.append(0, np.arange(width)), num_words)
    flat_symbols = symbols.ravel()
    flat_tree = tree.ravel()
    rows = np.arange(num_words)
    while len(rows := rows[tree[rows, 1] < merges.none * width]):
        base = rows * (width + 1)
        tree_base = rows * (2 * width)
        rank, left = np.divmod(flat_tree[tree_base + 1], width)
        right = next_pos[base + left]
        successor = next_pos[base + right]
        flat_symbols[base + left], flat_symbols[base + right] = (
            merges.results[rank],
            TOMBSTONE,
        )
        next_pos[base + left], prev_pos[base + successor] = successor, left
        for pos in (right, left, prev_pos[base + left]):
            node = width + pos
            min_key = (
                merges.ranks(
                    flat_symbols[base + pos], flat_symbols[base + next_pos[base + pos]]
                )
                * width
                + pos
            )
            for _ in range(width.bit_length() - 1):
                flat_tree[tree_base + node] = min_key
                node, min_key = node >> 1, np.minimum(
                    min_key, flat_tree[tree_base + (node ^ 1)]
                )
            flat_tree[tree_base + 1] = min_key
    return symbols[:, :width]
