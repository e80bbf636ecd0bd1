"""Byte-level BPE encoding and decoding, with a contiguous array of merge ranks per word.

A short word is stored as a row of tokens and a row of merge ranks for its adjacent pairs. Each step scans for the
lowest rank, merges that pair and recomputes the two neighbouring ranks. Steps are vectorised across all distinct
words in a block that have the same token count. Scanning at every step is quadratic in the word length, so the
rare long words keep their ranks in a heap instead, which produces the same tokens.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from dnsferry.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    flatten_list_column,
    to_list_column,
    lengths_to_offsets,
)
from dnsferry.llm.batches import lean_batches
from dnsferry.llm.blocks import TextBlock, iter_text_blocks
from dnsferry.llm.corpus import select_utf8_texts

# Each distinct word is encoded once per block, so blocks are larger here than elsewhere.
BLOCK_BYTES = 1 << 22

_SHORT_WORD_BYTES = 128
_UNKNOWN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# Suffixes that byte-level tokenizers split off together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class BytePairCodec:
    """A byte-level BPE codec that loads its vocabulary and merges from a `tokenizers` JSON file."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.size: int = max([*vocabulary.values(), *self._added.values()]) + 1

        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(
            [
                vocabulary[left] * self.size + vocabulary[right]
                for left, right in merges
            ],
            "int64",
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of valid UTF-8, returning the token ids and per-text offsets."""
        # Pre-tokenization needs about 20 bytes of memory per input byte, so it runs on one sub-block at a time.
        word_ends = (
            block.offsets[start]
            + _find_word_boundaries(part, self._added_spans(part))[1:]
            for start, part in block.parts()
        )
        word_offsets = np.concatenate([[0], *word_ends])
        words = to_binary_column(block.data, word_offsets).dictionary_encode()
        ids, offsets = flatten_list_column(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), offsets[np.searchsorted(word_offsets, block.offsets)]

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_list_column(sequences)
        ids = ids.fill_null(self.size).to_numpy()
        data, byte_offsets = flatten_binary_column(
            self._spellings.take(
                np.where((ids < 0) | (ids > self.size), self.size, ids)
            )
        )
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[offsets].tolist())
        ]

    def _added_spans(self, block: TextBlock) -> list[tuple[int, int]]:
        """Return the byte spans of added tokens, such as the end-of-text token."""
        raw = block.data.tobytes()
        present_tokens = sorted(
            (content for content in self._added if content in raw),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for span in pairwise(block.offsets.tolist())
            for match in pattern.finditer(raw, *span)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Merging only shortens a word, so they overwrite its leading byte ids."""
        data, offsets = flatten_binary_column(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        for content, token_id in self._added.items():
            if (word_index := words.index(content).as_py()) >= 0:
                ids[starts[word_index]], token_counts[word_index] = token_id, 1
        long_words = np.flatnonzero(token_counts > _SHORT_WORD_BYTES)
        self._merge_short_words(ids, starts, token_counts)
        merge_ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(long_words)
            else {}
        )
        for word_index, start in zip(long_words, starts[long_words]):
            tokens = self._merge_long_word(
                ids[start : start + token_counts[word_index]], merge_ranks
            )
            ids[start : start + len(tokens)], token_counts[word_index] = tokens, len(
                tokens
            )
        return to_list_column(
            ids[np.arange(len(ids)) < np.repeat(starts + token_counts, lengths)],
            lengths_to_offsets(token_counts),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        pairs = left.astype(np.int64) * self.size + right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Apply merges in place, longest words first. After each merge, words are batched with others of their new length."""
        max_width = token_counts[token_counts <= _SHORT_WORD_BYTES].max(initial=1)
        active_words = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.uint32
        )
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(token_counts == width)
            new_tokens = ids[starts[new_words, None] + np.arange(width)]
            active_words, tokens = np.concatenate(
                [active_words, new_words]
            ), np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active_words)), merge_positions]
            done = min_ranks >= len(self._merged_ids)
            (
                ids[starts[active_words[done], None] + np.arange(width)],
                token_counts[active_words[done]],
            ) = (tokens[done], width)
            active_words, tokens, ranks, merge_positions, min_ranks = (
                values.compress(~done, axis=0)
                for values in (active_words, tokens, ranks, merge_positions, min_ranks)
            )

            tokens, ranks = _drop_column_per_row(
                tokens, merge_positions + 1
            ), _drop_column_per_row(ranks, merge_positions)
            tokens[np.arange(len(active_words)), merge_positions] = self._merged_ids[
                min_ranks
            ]
            for pair_positions in (merge_positions - 1, merge_positions):
                rows = np.flatnonzero(
                    (pair_positions >= 0) & (pair_positions < width - 2)
                )
                columns = pair_positions[rows]
                ranks[rows, columns] = self._ranks(
                    tokens[rows, columns], tokens[rows, columns + 1]
                )
        ids[starts[active_words]], token_counts[active_words] = tokens[:, 0], 1

    def _merge_long_word(
        self, byte_ids: np.ndarray, merge_ranks: dict[int, int]
    ) -> list[int]:
        tokens, end = byte_ids.tolist(), len(byte_ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), None]
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(ranks[:-1])
            if rank < len(self._merged_ids)
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[pos], ranks[right] = (
                int(self._merged_ids[rank]),
                None,
                None,
                None,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = merge_ranks.get(
                        tokens[left] * self.size + tokens[next_pos[left]]
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode each document as (doc_id, ids), matching the `tokenizers` library with `add_special_tokens=False`.

    Empty or null text produces no ids. Rows with a null `doc_id` are dropped, and the rest are deduplicated by it.
    """

    @lean_batches
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches, BLOCK_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_list_column(*codec.encode(block))}
            )

    return select_utf8_texts(docs_df).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add the decoded `text` to each (doc_id, ids) row. A null list decodes to an empty string."""

    @lean_batches
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "text", pa.array(codec.decode(batch["ids"]), pa.string())
            )
            for batch in batches
        )

    typed_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return typed_df.mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a code point from U+0100 upwards."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `matrix` with element `columns[i]` removed from each row `i`."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(matrix)), columns] = False
    return matrix[keep_mask].reshape(len(matrix), matrix.shape[1] - 1)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the `tokenizers` library's Unicode tables, which may differ from Python's."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 128, np.uint8)
    lookup[:128] = lookup[code_points[code_points >= 128]] = _OTHER
    chars = "".join(map(chr, np.flatnonzero(lookup != _UNKNOWN)))
    for char_class, pattern in _CLASS_PATTERNS.items():
        lookup[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
                        chars
                    ),
                )
            )
        ] = char_class
    return lookup[code_points]


def _find_word_boundaries(
    block: TextBlock, added_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Pre-tokenize a block and return the byte offsets of its word boundaries, which merges never cross.

    A word is an added token, a contraction, a run of letters, digits or other symbols with an optional leading
    space, or a run of whitespace. A whitespace run followed by other text excludes its last character.
    """
    code_points = np.frombuffer(str(block.data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(block.data & 0xC0 != 0x80, True))
    added_spans = np.searchsorted(
        byte_offsets, np.array(added_spans, np.int64).reshape(-1, 2)
    )
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[np.searchsorted(byte_offsets, block.offsets)] = is_hard_boundary[
        added_spans
    ] = True

    classes = _classify_code_points(code_points)
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    is_word_start = np.append(mark_run_starts(classes), True)
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_word_start[:-2] |= is_last_space
    is_word_start |= is_hard_boundary

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in added_spans:
        is_word_start[start + 1 : end] = False
    return byte_offsets[np.flatnonzero(is_word_start)]
