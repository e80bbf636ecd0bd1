"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return row_indices, np.arange(len(row_indices)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first value is always marked."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mark_duplicate_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to a run longer than one."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def find_true_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal spans of true values, split at row boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_span[:-1]),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their total counts. Fastest when `keys` consists of sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Argsort int64 keys by packing each index into the key's low bits. Faster than `np.argsort` for hashes."""
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    ties = np.flatnonzero(mark_duplicate_runs(mark_run_starts(packed >> index_bits)))
    order[ties] = order[ties][np.argsort(keys[order[ties]], kind="stable")]
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value that starts at each byte of `data`, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of `values`, split into rows at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column. Null lists are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
