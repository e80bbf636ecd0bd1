"""Sparse vectors of hashed features, one per text in a block."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from dnsferry.llm.arrays import mark_run_starts, find_runs

# No hash maps to this feature index, so a linear model can use it for its intercept.
INTERCEPT_INDEX = 0


class SparseVectors(NamedTuple):
    """Non-zero entries in coordinate (COO) format, sorted by text index and feature index."""

    text: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(self.text, self.values * weights[self.features], num_texts)

    def scaled(self, factors: np.ndarray) -> SparseVectors:
        """Multiply each value by its feature's factor and drop the resulting zeros."""
        values = self.values * factors[self.features]
        nonzero = np.flatnonzero(values)
        return SparseVectors(
            self.text[nonzero], self.features[nonzero], values[nonzero]
        )


def hash_to_feature_index(hashes: np.ndarray, num_features: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to feature indices from 1 to `num_features` - 1."""
    return ((hashes >> 32) * (num_features - 1) >> 32).view(np.int64) + 1


def count_features(text_idx: np.ndarray, features: np.ndarray) -> SparseVectors:
    """Count the occurrences of each feature in each text."""
    pairs = text_idx << 32 | features
    pairs.sort()
    starts, counts = find_runs(mark_run_starts(pairs))
    return SparseVectors(pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts)
