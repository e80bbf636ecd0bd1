"""MinHash LSH keys for matching lines that share many character n-grams, even if they share few words.

A sketch holds one byte from each of 64 MinHashes of a line's n-grams (Broder, 1997), and a band key combines four.
Short lines need short n-grams for any to survive an edit, while long lines share most short n-grams by chance. The
n-gram size therefore depends on line length, and a line near the threshold between two sizes gets a sketch for each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from dnsferry.llm.arrays import mark_run_starts, mix64, lengths_to_offsets

SKETCH_BYTES = 64
MAX_BANDS = 256

# Pairs of (n-gram size, maximum line length).
_NGRAM_SIZES = ((2, 12), (3, 24), (4, 45), (6, 110), (7, math.inf))
# N-grams are scanned once per MinHash, so they are processed in batches that fit in the CPU cache.
_NGRAM_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIERS = mix64(np.arange(1, SKETCH_BYTES + 1)).astype(np.uint32) | 1
# A band takes one byte from each quarter of a sketch. Each group of 16 bands covers all bytes in new combinations.
_BAND_INDICES = np.array(
    [
        [16 * quarter + (band + band // 16 * quarter) % 16 for quarter in range(4)]
        for band in range(MAX_BANDS)
    ]
)


def compute_sketches(
    lines: list[str], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches, one per row, and per-line offsets. Lines of similar length share an n-gram size."""
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    line_indices, sketches, min_length = [], [], 0
    for ngram_size, max_length in _NGRAM_SIZES:
        line_indices.append(
            np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        )
        sketches.append(
            _sketch_lines(
                [lines[i] for i in line_indices[-1]],
                lengths[line_indices[-1]],
                ngram_size,
            )
        )
        min_length = max_length * min_similarity
    line_indices = np.concatenate(line_indices)
    return np.concatenate(sketches)[
        np.argsort(line_indices, kind="stable")
    ], lengths_to_offsets(np.bincount(line_indices))


def compute_band_keys(sketches: np.ndarray, bands: Sequence[int]) -> np.ndarray:
    """Return a 32-bit key per sketch and band. Within a band, equal keys imply identical bytes."""
    return sketches.take(_BAND_INDICES[np.asarray(bands)].ravel(), axis=1).view(
        np.uint32
    )


def _sketch_lines(lines: list[str], lengths: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute one sketch per line. Lines are padded so that each character appears in `ngram_size` n-grams."""
    code_points = np.frombuffer(
        ("\0" * (ngram_size - 1)).join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(lengths + ngram_size - 1)
    sketches = np.empty((len(lines), SKETCH_BYTES), np.uint8)
    for start, end in pairwise(
        [
            *np.flatnonzero(mark_run_starts(offsets[:-1] // _NGRAM_BATCH_SIZE)),
            len(lines),
        ]
    ):
        sketches[start:end] = _compute_minhashes(
            code_points[offsets[start] :],
            offsets[start : end + 1] - offsets[start],
            ngram_size,
        ).T
    return sketches


def _compute_minhashes(
    code_points: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a MinHash matrix with one row per hash function and one column per n-gram range in `offsets`."""
    ngram_hashes = np.zeros(offsets[-1], np.uint32)
    starts = offsets[:-1]
    buffer = np.empty_like(ngram_hashes)
    minhashes = np.empty((SKETCH_BYTES, len(starts)), np.uint32)
    for shift in range(ngram_size):
        ngram_hashes += code_points[shift : shift + len(ngram_hashes)]
        ngram_hashes *= 0x9E3779B1
        ngram_hashes ^= np.right_shift(ngram_hashes, 15, out=buffer)
    for multiplier, minhash_row in zip(_HASH_MULTIPLIERS, minhashes, strict=True):
        np.minimum.reduceat(
            np.multiply(ngram_hashes, multiplier, out=buffer), starts, out=minhash_row
        )
    return minhashes
