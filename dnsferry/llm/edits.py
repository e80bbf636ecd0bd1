"""Vectorised edit distance threshold checks for batches of text pairs.

Based on Ukkonen, "Algorithms for approximate string matching" (1985): for each edit count, only the furthest point
reached on each diagonal of the dynamic programming (DP) matrix is stored. The cost is quadratic in the actual distance
rather than in the text length, which suits near-duplicates.

Pairs that turn out to be further apart fall back to the bit-vector algorithm of Myers (1999), banded as in Hyyrö
(2003), where a matrix cell takes one bit rather than an array element. Large batches of narrow bands are stored in
arrays of machine words; small batches and wide bands are stored in one arbitrary-precision integer.

Two bounds let most pairs skip that work. The cost of any alignment is an upper bound on the distance, and the distance
computed on only the low bits of each character is a lower bound. All results are therefore exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dnsferry.llm.arrays import LOW_BYTE_MASKS, lengths_to_offsets, sliding_byte_windows

_MAX_STRIDE = 256
_COMPARISON_BATCH_SIZE = 1 << 21
_SENTINEL_CODE_POINT = 0x110000
# The diagonal search stops at the edit limit divided by this value. Beyond that, bit vectors are cheaper.
_DIAGONAL_SHARE = 12
_COLUMN_BATCH_SIZE = 32
# Diagonals stored per machine word. Each remaining bit lets the band shift by one column.
_DIAGONALS_PER_WORD = 56
_BAND_MASK = np.array((1 << _DIAGONALS_PER_WORD) - 1, np.uint64)
_BAND_SHIFTS = np.arange(64 - _DIAGONALS_PER_WORD, dtype=np.uint64)[:, None, None]
_MAX_WORDS = 8
_MIN_PAIRS = 192
_WORD_BATCH_SIZE = 1 << 13
_LOW_BIT_PLANES = 5
# After a mismatch, the greedy alignment searches this window for an anchor of `_ANCHOR_LENGTH` matching characters.
_SEARCH_WINDOW = 24
_ANCHOR_LENGTH = 6
_ALIGNMENT_STRIDE = 64
_ALIGNMENT_BATCH_SIZE = 1 << 13

# Edit limit at which a band no longer fits in `_MAX_WORDS` machine words.
WIDE_BAND_THRESHOLD = _MAX_WORDS * _DIAGONALS_PER_WORD


class EncodedTexts:
    """Texts that are encoded once and reused across pairwise comparisons."""

    def __init__(self, texts: Sequence[str]):
        self._texts = texts
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))

    def within_edits(
        self, one: np.ndarray, other: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether the texts at each pair of indices have an edit distance of at most `max_edits`."""
        is_match = np.zeros(len(one), bool)
        for pairs in np.array_split(
            np.argsort(max_edits), len(one) // _ALIGNMENT_BATCH_SIZE + 1
        ):
            is_match[pairs] = self.align_within(
                one[pairs], other[pairs], max_edits[pairs]
            )
        pairs = np.flatnonzero(~is_match)
        pairs = pairs[
            self._by_bits(one[pairs], other[pairs], max_edits[pairs], exact=False)
        ]
        text_idx, inverse = np.unique(
            np.stack([one[pairs], other[pairs]]), return_inverse=True
        )
        candidates = EncodedTexts([self._texts[i] for i in text_idx.tolist()])
        is_match[pairs] = candidates._by_bits(
            *inverse.reshape(2, -1), max_edits[pairs], exact=True
        )
        return is_match

    def align_within(
        self, one: np.ndarray, other: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether a greedy alignment, which replaces the gaps between matching runs, costs at most `max_edits`."""
        code_points, starts = self._points
        windows = sliding_window_view(code_points, _ALIGNMENT_STRIDE)
        anchors = self._anchors
        positions, budget = starts[np.stack([one, other])], max_edits.astype(np.int64)
        ends, pairs, is_match = (
            positions + self.lengths[np.stack([one, other])],
            np.arange(len(one)),
            np.zeros(len(one), bool),
        )
        while len(pairs):
            mismatches = windows[positions[0]] != windows[positions[1]]
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(pairs)), first_mismatch]
            match_lengths = np.minimum(
                np.where(has_mismatch, first_mismatch, _ALIGNMENT_STRIDE),
                (ends - positions).min(axis=0),
            )
            positions += match_lengths

            left_anchors, right_anchors = (
                anchors[positions[:, has_mismatch]] & LOW_BYTE_MASKS[_ANCHOR_LENGTH]
            )
            anchor_matches = (
                left_anchors[:, :, None] == right_anchors[:, None, :]
            ).reshape(-1, _SEARCH_WINDOW**2)
            anchor_matches[:, 0], anchor_matches[:, -1] = False, True
            skipped = np.zeros_like(positions)
            remaining = ends - positions
            skipped[:, has_mismatch] = np.divmod(
                anchor_matches.argmax(axis=1), _SEARCH_WINDOW
            )
            # If no anchor matches, resume at the same distance from the end of both texts.
            skipped += (skipped.min(axis=0) == _SEARCH_WINDOW - 1) * (
                remaining - remaining.min(axis=0)
            )
            skipped = np.minimum(skipped, remaining)
            positions, remaining, budget = (
                positions + skipped,
                remaining - skipped,
                budget - skipped.max(axis=0),
            )

            is_match[pairs] = remaining.max(axis=0) <= budget
            active = np.flatnonzero(
                ~is_match[pairs] & (np.abs(remaining[0] - remaining[1]) <= budget)
            )
            positions, ends, budget, pairs = (
                array.take(active, axis=-1)
                for array in (positions, ends, budget, pairs)
            )
        return is_match

    def _by_bits(
        self, one: np.ndarray, other: np.ndarray, max_edits: np.ndarray, exact: bool
    ) -> np.ndarray:
        """Compute `within_edits` with bit vectors. If not `exact`, only reject the pairs that are cheap to rule out."""
        length_diff = self.lengths[other] - self.lengths[one]
        shorter, longer = np.where(length_diff < 0, (other, one), (one, other))
        is_match = np.zeros(len(one), bool)
        undecided = np.abs(length_diff) <= max_edits
        words_needed = max_edits // _DIAGONALS_PER_WORD + 1
        for num_words in range(1, _MAX_WORDS + 1):
            eligible = np.flatnonzero(undecided & (words_needed <= num_words))
            if len(eligible) >= _MIN_PAIRS:
                undecided[eligible], planes = False, (
                    self._planes if exact else self._low_planes
                )
                for pairs in np.array_split(
                    eligible, -(-len(eligible) * num_words // _WORD_BATCH_SIZE)
                ):
                    is_match[pairs] = self._within_words(
                        planes,
                        shorter[pairs],
                        longer[pairs],
                        max_edits[pairs],
                        num_words,
                    )
        if not exact:
            return is_match | undecided

        # A band has one bit per diagonal reachable within the edit limit, plus extra bits for counts and carries.
        widths = (max_edits + 8) // 32 * 32 + 32
        width_exponents = np.frexp(widths)[1]
        for exponent in np.unique(width_exponents[undecided]):
            pairs = np.flatnonzero(undecided & (width_exponents == exponent))
            texts = (
                [self._texts[i] for i in side[pairs].tolist()]
                for side in (shorter, longer)
            )
            is_match[pairs] = _within_band(
                *texts, max_edits[pairs], int(widths[pairs].max())
            )
        return is_match

    @cached_property
    def _points(self) -> tuple[np.ndarray, np.ndarray]:
        """The code points of all texts, padded to a multiple of 64, and the start offset of each text."""
        code_points, starts, _ = _encode_padded(self._texts, 64 * (_MAX_WORDS + 2))
        return code_points[: len(code_points) // 64 * 64], starts

    @cached_property
    def _anchors(self) -> np.ndarray:
        """A search window of anchors at each position. Each anchor packs the low bytes of eight consecutive characters."""
        return sliding_window_view(
            sliding_byte_windows(self._points[0].astype(np.uint8), "<u8"),
            _SEARCH_WINDOW,
        )

    @cached_property
    def _low_planes(self) -> np.ndarray:
        low_bytes = self._points[0].astype(np.uint8)
        return np.stack(
            [
                np.packbits(low_bytes & 1 << bit, bitorder="little")
                for bit in range(_LOW_BIT_PLANES)
            ]
        ).view("<u8")

    @cached_property
    def _planes(self) -> np.ndarray:
        """Bit planes of the characters' alphabet ranks: plane i holds bit i of every character's rank."""
        code_points, _ = self._points
        in_alphabet = np.zeros(code_points.max() + 1, bool)
        in_alphabet[code_points] = True
        max_rank = int(in_alphabet.sum()) - 1
        ranks = (in_alphabet.cumsum() - 1).astype(np.min_scalar_type(max_rank))[
            code_points
        ]
        planes = [
            np.packbits(ranks & 1 << bit != 0, bitorder="little")
            for bit in range(max_rank.bit_length() or 1)
        ]
        return np.stack(planes).view("<u8")

    def _within_words(
        self,
        planes: np.ndarray,
        shorter: np.ndarray,
        longer: np.ndarray,
        max_edits: np.ndarray,
        words: int,
    ) -> np.ndarray:
        """Compute `_within_band` with each pair's band stored in a column of `words` machine words."""
        _, starts = self._points
        num_cols = self.lengths[shorter]
        distance = self.lengths[longer] - self.lengths[shorter]
        upper_width = (max_edits - distance) // 2
        bit_offsets = _DIAGONALS_PER_WORD * np.arange(words)[:, None]
        col_starts = starts[shorter]
        row_starts = starts[longer] - upper_width
        final_bit = upper_width + distance

        def mask_bits_below(position: np.ndarray) -> np.ndarray:
            return (
                1
                << np.clip(position - bit_offsets, 0, _DIAGONALS_PER_WORD).astype(
                    np.uint64
                )
            ) - 1

        vert_neg, final_mask = mask_bits_below(upper_width), mask_bits_below(
            final_bit + 1
        ) ^ mask_bits_below(final_bit)
        vert_pos, pairs, col_offset = (
            vert_neg ^ _BAND_MASK,
            np.arange(len(max_edits)),
            0,
        )
        while len(pairs):
            zero_cost_steps = np.zeros_like(vert_pos)
            for match_mask in _compute_match_masks(
                planes,
                row_starts[pairs] + col_offset + bit_offsets,
                col_starts[pairs] + col_offset,
            ):
                sums = (match_mask & vert_pos) + vert_pos
                for low_word, high_word in pairwise(sums):
                    high_word += low_word >> _DIAGONALS_PER_WORD
                diag_zero = ((sums ^ vert_pos) | match_mask | vert_neg) & _BAND_MASK
                horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ _BAND_MASK)
                diag_zero_below = diag_zero >> 1
                diag_zero_below[:-1] |= (diag_zero[1:] & 1) << _DIAGONALS_PER_WORD - 1
                vert_pos, vert_neg = (diag_zero & vert_pos) | (
                    (diag_zero_below | horiz_pos) ^ _BAND_MASK
                ), diag_zero_below & horiz_pos
                zero_cost_steps += diag_zero & final_mask

            distance[pairs] += len(_BAND_SHIFTS) - (
                zero_cost_steps.sum(axis=0).view(np.int64)
                >> final_bit[pairs] % _DIAGONALS_PER_WORD
            )
            col_offset += len(_BAND_SHIFTS)
            active = np.flatnonzero(
                (distance[pairs] <= max_edits[pairs]) & (col_offset < num_cols[pairs])
            )
            vert_pos, vert_neg, final_mask, pairs = (
                array.take(active, axis=-1)
                for array in (vert_pos, vert_neg, final_mask, pairs)
            )
        return distance <= max_edits


def within_edits(
    left_texts: list[str], right_texts: list[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return whether the Levenshtein distance of each pair, in code points, is at most its `max_edits`."""
    left, left_starts, left_lengths = _encode_code_points(
        left_texts, end_mark=_SENTINEL_CODE_POINT
    )
    right, right_starts, right_lengths = _encode_code_points(
        right_texts, end_mark=_SENTINEL_CODE_POINT + 1
    )
    is_match = np.zeros(len(left_texts), bool)
    final_diagonal = right_lengths - left_lengths
    pairs = np.flatnonzero(np.abs(final_diagonal) <= max_edits)
    wavefront = np.zeros((len(pairs), 1), np.int64)
    edits = 0
    needs_fallback = np.zeros(len(left_texts), bool)
    while len(pairs):
        diagonals = np.arange(-edits, edits + 1)
        wavefront = np.minimum(
            wavefront,
            np.minimum(
                left_lengths[pairs, None], right_lengths[pairs, None] - diagonals
            ),
        )
        # Clamp out-of-bounds diagonals to the sentinel before their text, which never matches.
        left_positions = left_starts[pairs, None] + np.maximum(wavefront, -1)
        right_positions = right_starts[pairs, None] + np.maximum(
            wavefront + diagonals, -1
        )
        wavefront += _matching(
            left, left_positions.ravel(), right, right_positions.ravel()
        ).reshape(wavefront.shape)

        furthest = wavefront[
            np.arange(len(pairs)), np.clip(final_diagonal[pairs] + edits, 0, 2 * edits)
        ]
        is_match[pairs] = (np.abs(final_diagonal[pairs]) <= edits) & (
            furthest == left_lengths[pairs]
        )
        undecided = ~is_match[pairs] & (edits < max_edits[pairs])
        needs_fallback[pairs] = undecided & (
            edits * _DIAGONAL_SHARE >= max_edits[pairs]
        )
        undecided &= ~needs_fallback[pairs]
        padded = np.full((undecided.sum(), 2 * edits + 5), np.iinfo(np.int32).min)
        padded[:, 2:-2] = wavefront[undecided]
        wavefront = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
        pairs, edits = pairs[undecided], edits + 1

    fallback_pairs = np.flatnonzero(needs_fallback)
    texts = EncodedTexts(
        [side[i] for side in (left_texts, right_texts) for i in fallback_pairs.tolist()]
    )
    is_match[fallback_pairs] = texts.within_edits(
        *np.arange(2 * len(fallback_pairs)).reshape(2, -1), max_edits[fallback_pairs]
    )
    return is_match


def _compute_match_masks(
    planes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """For each band shift, return a bitmask of the characters starting at `rows` that match that column's character."""
    masks = np.full((len(_BAND_SHIFTS), *rows.shape), np.iinfo(np.uint64).max)
    flip_mask = np.empty_like(masks[:, :1])
    plane_matches = np.empty_like(masks)
    for row_bits, col_bits in zip(
        _read_bit_windows(planes, rows), _read_bit_windows(planes, columns), strict=True
    ):
        np.right_shift(col_bits, _BAND_SHIFTS, out=flip_mask)
        flip_mask &= 1
        flip_mask -= 1
        masks &= np.bitwise_xor(row_bits, flip_mask, out=plane_matches)
    return np.right_shift(masks, _BAND_SHIFTS, out=masks)


def _read_bit_windows(planes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Read a 64-bit window from each plane at each bit offset in `places`."""
    word_idx = places >> 6
    shift = (places & 63).astype(np.uint64)
    return (
        planes.take(word_idx, axis=1) >> shift
        | planes.take(word_idx + 1, axis=1) << 64 - shift
    )


def _within_band(
    shorter: Sequence[str], longer: Sequence[str], max_edits: np.ndarray, width: int
) -> np.ndarray:
    """Compute `within_edits` one DP matrix column at a time, with the bands of all pairs packed into one integer.

    Distances never decrease along the final diagonal, so a pair is dropped once its distance there exceeds the limit.
    """
    col_chars, col_starts, num_cols = _encode_padded(shorter, 0)
    row_chars, row_starts, num_rows = _encode_padded(longer, width)
    distance = num_rows - num_cols
    upper_width = (max_edits.astype(np.int64) - distance) // 2
    row_starts = row_starts - upper_width
    final_bit = upper_width + distance
    bit_idx = np.arange(width)
    # Three masks per band: vertical deltas of +1 and -1 (a cell minus the cell above it), and the final diagonal.
    bands = np.stack(
        [
            (bit_idx >= upper_width[:, None]) & (bit_idx < width - 1),
            bit_idx < upper_width[:, None],
            bit_idx == final_bit[:, None],
        ]
    )
    bands, pairs, col_offset = (
        np.packbits(bands, axis=2, bitorder="little"),
        np.arange(len(max_edits)),
        0,
    )
    while len(pairs):
        vert_pos, vert_neg, final_mask = (
            int.from_bytes(vector.tobytes(), "little") for vector in bands
        )
        band_mask = int.from_bytes(
            ((1 << width - 1) - 1).to_bytes(width // 8, "little") * len(pairs), "little"
        )
        row_windows = sliding_window_view(row_chars, width + _COLUMN_BATCH_SIZE)[
            row_starts[pairs] + col_offset
        ]
        col_windows = sliding_window_view(col_chars, _COLUMN_BATCH_SIZE)[
            col_starts[pairs] + col_offset
        ]
        zero_cost_steps = 0
        for step in range(_COLUMN_BATCH_SIZE):
            match_mask = np.packbits(
                row_windows[:, step : step + width] == col_windows[:, step, None],
                bitorder="little",
            )
            match_mask = int.from_bytes(match_mask.tobytes(), "little")
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ band_mask)
            diag_zero_below = (diag_zero >> 1) & band_mask
            vert_pos, vert_neg = (diag_zero & vert_pos) | (
                (diag_zero_below | horiz_pos) ^ band_mask
            ), diag_zero_below & horiz_pos
            zero_cost_steps += diag_zero & final_mask

        buffers = (
            vector.to_bytes(bands[0].size, "little")
            for vector in (vert_pos, vert_neg, final_mask, zero_cost_steps)
        )
        state = np.frombuffer(b"".join(buffers), np.uint8).reshape(4, len(pairs), -1)
        byte_idx, shift = np.divmod(final_bit[pairs], 8)
        low_byte, high_byte = (
            state[3, np.arange(len(pairs)), i].astype(np.int64)
            for i in (byte_idx, byte_idx + 1)
        )
        distance[pairs] += _COLUMN_BATCH_SIZE - ((high_byte << 8 | low_byte) >> shift)
        col_offset += _COLUMN_BATCH_SIZE
        active = (distance[pairs] <= max_edits[pairs]) & (col_offset < num_cols[pairs])
        bands, pairs = state[:3, active], pairs[active]
    return distance <= max_edits


def _encode_padded(
    texts: Sequence[str], margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return concatenated code points, start offsets and lengths. All texts get the same suffix, which preserves distances."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = ("\0" * _COLUMN_BATCH_SIZE).join(["\0" * margin, *texts, "\0" * margin])
    starts = (
        lengths_to_offsets(lengths + _COLUMN_BATCH_SIZE)[:-1]
        + margin
        + _COLUMN_BATCH_SIZE
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), starts, lengths


def _encode_code_points(
    texts: list[str], end_mark: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return concatenated code points, start offsets and lengths, with the sentinel `end_mark` after each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    terminated = np.insert(
        code_points,
        np.append(offsets[1:], np.full(_MAX_STRIDE, len(code_points))),
        end_mark,
    )
    return terminated, offsets[:-1] + np.arange(len(texts)), lengths


def _matching(
    one: np.ndarray, in_one: np.ndarray, other: np.ndarray, in_other: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the two code point arrays, starting at each pair of offsets."""
    lengths = np.zeros(len(in_one), np.int64)
    stride = 1
    active = np.flatnonzero(one[in_one] == other[in_other])
    while len(active):
        stride = min(4 * stride, _MAX_STRIDE, _COMPARISON_BATCH_SIZE // len(active) + 1)
        windows = sliding_window_view(one, stride)[in_one[active] + lengths[active]]
        mismatches = (
            windows
            != sliding_window_view(other, stride)[in_other[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch]
    return lengths
