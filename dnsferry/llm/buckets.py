"""Find rows that share a 32-bit key in any of several LSH bands.

This specialises the shuffle in `dnsferry.llm.exchange` for keys short enough to be packed into a 64-bit integer with
the low 32 bits of the row id. Each packet stores the high 32 bits once, and entries are sorted as plain integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dnsferry.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    mark_duplicate_runs,
    mix64,
    find_runs,
)
from dnsferry.llm.batches import coalesce_batches, lean_batches, lean_group
from dnsferry.llm.exchange import get_num_shuffle_partitions
from dnsferry.storage.workspace import Workspace

# Maximum entries per key that one packet sends to the key's partition. Limits skew from hot keys.
LARGE_BUCKET_SIZE = 32

_SEND_BUFFER_BYTES = 1 << 23
_LOW_32_MASK = 0xFFFFFFFF
_BANDS_PER_TASK = 8


def find_shared_buckets(
    df: DataFrame,
    key_fn: Callable[[pa.RecordBatch, range], tuple[np.ndarray, np.ndarray]],
    bands: range,
    estimated_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return (bucket, number) for each key that a row shares with another row in the same band.

    `key_fn` returns row ids, ideally in consecutive runs, and a matrix of their unsigned keys for `bands`.
    A bucket with fewer than `LARGE_BUCKET_SIZE` rows is identified by a hash of its row ids, so the same rows get
    the same bucket id in every band.
    """
    num_partitions = get_num_shuffle_partitions(df.sparkSession, estimated_rows)

    @lean_batches
    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _SEND_BUFFER_BYTES):
            row_ids, keys = key_fn(batch, bands)
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(row_ids >> 32)), len(row_ids)]
            ):
                for band, band_keys in zip(bands, keys[start:end].T):
                    yield _build_band_packets(
                        band, band_keys, row_ids[start:end], num_partitions
                    )

    packets_df = workspace.save(
        df.mapInArrow(
            build_packets, "band long, owner long, high long, entries binary"
        ),
        "packets",
    )
    partitioned_df = packets_df.repartition(
        num_partitions * -(-len(bands) // _BANDS_PER_TASK), "band", "owner"
    )
    return partitioned_df.groupBy("band", "owner").applyInArrow(
        _find_key_collisions, "bucket long, number long"
    )


def _build_band_packets(
    band: int, keys: np.ndarray, row_ids: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    """Range-partition one band's entries into packets. Keys are hashed bijectively to balance the ranges.

    Entries beyond the first `LARGE_BUCKET_SIZE` of a key need no comparison. They go to an overflow partition with a
    negative `owner`, chosen by the sender.
    """
    entries = (keys * 0x9E3779B1).astype(np.uint64) << 32 | row_ids.astype(np.uint32)
    entries.sort()
    is_overflow = np.zeros(len(entries), bool)
    is_overflow[LARGE_BUCKET_SIZE:] = (
        entries[LARGE_BUCKET_SIZE:] ^ entries[:-LARGE_BUCKET_SIZE] <= _LOW_32_MASK
    )
    capped_entries = entries[~is_overflow]
    starts = np.searchsorted(
        capped_entries,
        (np.arange(num_partitions, dtype=np.uint64) << 32) // num_partitions << 32,
    )
    offsets = np.append(starts, [len(capped_entries), len(entries)])
    columns = {
        "band": np.full(num_partitions + 1, band),
        "owner": np.append(
            np.arange(num_partitions), -1 - int(mix64(row_ids[:1])[0]) % num_partitions
        ),
        "high": np.full(num_partitions + 1, row_ids[0] >> 32),
        "entries": to_binary_column(
            np.concatenate([capped_entries, entries[is_overflow]]), offsets
        ),
    }
    return pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _decode_packets(
    packets: pa.RecordBatch, entry_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band-prefixed key and full row id of each entry at `entry_indices`."""
    data, offsets = flatten_binary_column(packets["entries"])
    entries = data.view(np.int64)[entry_indices]
    packet_indices = np.searchsorted(offsets // 8, entry_indices, "right") - 1
    band_bits, high_bits = (
        packets[name].to_numpy()[packet_indices] << 32 for name in ("band", "high")
    )
    return band_bits | entries >> 32 & _LOW_32_MASK, high_bits | entries & _LOW_32_MASK


@lean_group
def _find_key_collisions(received: pa.Table) -> pa.Table:
    packets = received.combine_chunks().to_batches()[0]
    entries = flatten_binary_column(packets["entries"])[0].view(np.int64)
    if packets["owner"][0].as_py() < 0:
        keys, row_ids = _decode_packets(packets, np.arange(len(entries)))
        return pa.table({"bucket": keys, "number": row_ids})

    packed = entries & ~_LOW_32_MASK | np.arange(len(entries))
    packed.sort()
    keys, row_ids = _decode_packets(
        packets,
        packed[mark_duplicate_runs(mark_run_starts(packed >> 32))] & _LOW_32_MASK,
    )
    starts, sizes = find_runs(mark_run_starts(keys))
    bucket_ids = np.add.reduceat(mix64(~row_ids), starts).view(np.int64)
    # A large bucket may have members in overflow partitions, so its key is used as the bucket id.
    return pa.table(
        {
            "bucket": np.repeat(
                np.where(sizes < LARGE_BUCKET_SIZE, bucket_ids, keys[starts]), sizes
            ),
            "number": row_ids,
        }
    )
