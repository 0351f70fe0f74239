"""Hashed character n-grams of whole texts, as sparse TF-IDF vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2 ** 32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``slots`` and ``values``."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per stored value, by row. Rows must be non-empty."""
        return np.add.reduceat(terms, self.offsets[:-1], dtype=np.float64)


def count_ngrams(texts: pa.Array, max_n: int, slot_bits: int) -> SparseRows:
    """Count lowercased n-grams of 1 to ``max_n`` code points in ``2 ** slot_bits`` hash slots.

    Each text is padded with a space at both ends, so no row is empty.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    # Pack row and slot into the narrowest integer key that fits, so one sort counts all rows.
    key_type = np.uint32 if len(padded) << slot_bits < 2**32 else np.uint64
    row_keys = np.arange(len(padded) + 1, dtype=key_type) << slot_bits
    rows = np.repeat(row_keys[:-1], [len(text) for text in padded])

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(max_n):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        base = rows[: len(hashes)]
        keys.append(
            (base | (hashes * _HASH_MULTIPLIER) >> (32 - slot_bits))[
                base == rows[shift:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    slots = (unique_keys & (2**slot_bits - 1)).astype(np.int64)
    return SparseRows(np.searchsorted(unique_keys, row_keys), slots, counts)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight sublinear term frequencies by ``idf`` and scale each row to unit L2 norm."""
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.slots]
    norms = np.sqrt(counts.row_sums(weights * weights)).astype(np.float32)
    return counts._replace(values=weights / np.repeat(norms, np.diff(counts.offsets)))
