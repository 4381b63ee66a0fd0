"""Binary codes with unbiased inner-product estimates (Gao and Long, "RaBitQ", SIGMOD 2024).

A unit vector is randomly rotated and quantized to its sign bits. Its correction factor is the inner product of the
vector with that code. A query vector's inner product with the code, divided by the factor, is an unbiased estimate
of their cosine similarity with known variance. The query vector is quantized to four bits per coordinate, using
stochastic rounding to keep the estimate unbiased.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from clearloom.llm.batches import chain_hashes

CODE_SCHEMA = "signs binary, factor float, levels binary, lowest float, step float"
_TOP_LEVEL = 15
_MIN_CODE_BITS = 256


def code_bits(dimensions: int) -> int:
    """Return the code length in bits. Short vectors are zero-padded before rotation to reduce estimation error."""
    return max(math.ceil(dimensions / 64) * 64, _MIN_CODE_BITS)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows that maps a vector to ``code_bits`` coordinates."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((code_bits(dimensions), dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors into the rows of a float64 matrix. They must be finite, non-zero and of equal length."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def encode(rotated: np.ndarray, ids: np.ndarray) -> dict[str, pa.Array]:
    """Quantize rotated vectors into the columns of ``CODE_SCHEMA``.

    The rounding noise is derived from the ids, so task retries are deterministic.
    """
    bits = rotated.shape[1]
    min_values = rotated.min(axis=1, keepdims=True)
    step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-12) / _TOP_LEVEL
    noise = (
        chain_hashes(ids.astype(np.uint64)[:, None], np.arange(bits, dtype=np.uint64))
        / 2.0**64
    )
    levels = np.minimum((rotated - min_values) / step + noise, _TOP_LEVEL).astype(
        np.uint8
    )
    return {
        "signs": _to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(np.abs(rotated).sum(axis=1) / math.sqrt(bits), pa.float32()),
        "levels": _to_binary(levels[:, : bits // 2] << 4 | levels[:, bits // 2 :]),
        "lowest": pa.array(min_values.ravel(), pa.float32()),
        "step": pa.array(step.ravel(), pa.float32()),
    }


@dataclass(frozen=True)
class Codes:
    """Unpacked codes, with one row per vector."""

    signs: np.ndarray
    factor: np.ndarray
    rounded: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Codes":
        packed = _from_binary(table["levels"])
        step = table["step"].to_numpy()
        dequantized = (
            np.hstack([packed >> 4, packed & 15]) * step[:, None]
            + table["lowest"].to_numpy()[:, None]
        )
        return cls(
            np.unpackbits(_from_binary(table["signs"]), axis=1),
            table["factor"].to_numpy(),
            dequantized,
            step,
        )

    def estimates(self, other: "Codes") -> np.ndarray:
        """Estimate cosine similarities, with one row per vector in ``self`` and one column per vector in ``other``."""
        scale = other.factor * np.float32(math.sqrt(self.signs.shape[1]))
        return (
            self.rounded @ ((2 * other.signs.astype(np.float32) - 1) / scale[:, None]).T
        )

    def may_reach(self, other: "Codes", threshold: float, miss: float) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        A pair exactly at the threshold is rejected with probability below ``miss``.
        """
        rotation_variance = (
            (1 - threshold**2)
            * np.maximum(1 - other.factor**2, 0)
            / (self.signs.shape[1] - 1)
        )
        rounding_variance = self.step.max() ** 2 / 4
        margin = (
            -NormalDist().inv_cdf(miss)
            * np.sqrt(rotation_variance + rounding_variance)
            / other.factor
        )
        return self.estimates(other) >= threshold - margin


def _to_binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _from_binary(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8).reshape(len(column), -1)
