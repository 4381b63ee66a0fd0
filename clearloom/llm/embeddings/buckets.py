"""Locality-sensitive hashing (LSH) on sampled sign bits, to avoid all-pairs comparison within a large label.

Each sign bit of two vectors differs with probability angle / pi. Each hash table samples ``bits`` sign bits as its
bucket key. The number of tables is chosen so that a pair at the threshold collides in at least one of them, up to
a given false negative rate.
"""

import math
from bisect import bisect_left
from functools import partial
from typing import NamedTuple

import numpy as np

SAMPLED_SIGNS = 256
_MAX_TABLES = 2048


class Banding(NamedTuple):
    bits: int
    tables: int


def bandings_by_size(threshold: float, miss: float, bucket_rows: int) -> list[Banding]:
    """Return a list whose entry ``n`` is the cheapest banding for a label with up to ``2 ** n`` vectors.

    Args:
        miss: the maximum false negative rate at the threshold, which every banding satisfies.
        bucket_rows: the size at which setting up a bucket costs as much as comparing all of its codes.
    """
    p_flip = math.acos(threshold) / math.pi
    distances = range(SAMPLED_SIGNS + 1)
    pmf = np.array(
        [
            math.comb(SAMPLED_SIGNS, n)
            * p_flip**n
            * (1 - p_flip) ** (SAMPLED_SIGNS - n)
            for n in distances
        ]
    )

    def find_min_tables(bits: int) -> int:
        p_no_collision = 1 - (1 - np.array(distances) / SAMPLED_SIGNS) ** bits
        return bisect_left(
            range(_MAX_TABLES),
            True,
            lo=1,
            key=lambda tables: pmf @ p_no_collision**tables <= miss,
        )

    candidates = [
        Banding(bits, tables)
        for bits in range(41)
        if (tables := find_min_tables(bits)) < _MAX_TABLES
    ]

    def estimate_cost(log2_size: int, banding: Banding) -> float:
        rows_per_bucket = 2.0 ** (log2_size - banding.bits)
        return banding.tables * (rows_per_bucket + bucket_rows**2 / rows_per_bucket)

    return [
        min(candidates, key=partial(estimate_cost, log2_size))
        for log2_size in range(64)
    ]


def bucket_keys(signs: np.ndarray, banding: Banding, seed: int) -> np.ndarray:
    """Return bucket keys with one row per code and one column per hash table.

    Adding tables does not change the keys of earlier tables.
    """
    samples = np.random.default_rng([seed, banding.bits]).integers(
        SAMPLED_SIGNS, size=(banding.tables, banding.bits)
    )
    keys = np.zeros((len(signs), banding.tables), np.int64)
    for bit_indices in samples.T:
        keys = keys << 1 | signs[:, bit_indices]
    return keys
