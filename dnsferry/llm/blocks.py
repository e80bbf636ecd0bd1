"""Task-local text processing: byte blocks, word tokenization, and 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dnsferry.llm.arrays import (
    LOW_BYTE_MASKS,
    mark_run_starts,
    flatten_binary_column,
    mix64,
    lengths_to_offsets,
    ragged_indices,
    find_true_spans,
    sliding_byte_windows,
)
from dnsferry.llm.batches import coalesce_batches

WHITESPACE = b" \t\n\v\f\r"

# Alternative lookup tables for classifying word bytes. Both treat non-ASCII bytes as part of a word.
NOT_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

_BLOCK_BYTES = 1 << 19
_LOWER_CASE = bytes(range(256)).lower()
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a block in order, with the word count of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    counts: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each `size`-word n-gram. A shorter text's words form a single n-gram."""
        ends = np.cumsum(self.counts)
        remaining_words = np.repeat(ends, self.counts) - np.arange(
            1, len(self.hashes) + 1
        )
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                remaining_words[:-shift] >= shift
            )
        is_ngram_start = (remaining_words >= size - 1) | mark_run_starts(self.text)
        return self.text[is_ngram_start], mix64(ngram_hashes[is_ngram_start])


class TextBlock(NamedTuple):
    """Consecutive texts stored as one array of UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.translated(_LOWER_CASE), self.offsets)

    def parts(self, size: int = _BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
        """Yield (first text index, block) for sub-blocks of about `size` bytes, split at text boundaries."""
        block_starts = np.flatnonzero(mark_run_starts(self.offsets[:-1] // size))
        for start, end in pairwise([*block_starts, len(self.offsets) - 1]):
            offsets = self.offsets[start : end + 1]
            yield start, TextBlock(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def words(self, is_word_byte: bytes = NOT_WHITESPACE) -> Words:
        starts, ends = find_true_spans(
            self.translated(is_word_byte).view(bool), self.offsets
        )
        counts = np.diff(np.searchsorted(starts, self.offsets))
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return Words(
            starts,
            ends - starts,
            _hashes(self.data, starts, ends - starts),
            text_indices,
            counts,
        )


def to_text_block(texts: pa.Array) -> TextBlock:
    return TextBlock(*flatten_binary_column(texts))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = _BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Rebatch rows to about `size` bytes of `text`, and yield each batch with its text block."""
    for batch in coalesce_batches(batches, size):
        for start, block in to_text_block(batch["text"]).parts(size):
            yield batch.slice(start, len(block.offsets) - 1), block


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words of any length, eight bytes at a time."""
    windows = sliding_byte_windows(data, "<u8")
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_words] - 1) >> 3
    word_indices, chunk_indices = ragged_indices(extra_chunk_counts)
    word_indices = long_words[word_indices]
    byte_offsets = 8 * chunk_indices + 8
    chunks = (
        windows[starts[word_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(chunks ^ mix64(byte_offsets)), lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))
