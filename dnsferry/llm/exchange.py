"""Shuffle very many small entries, such as one per shingle, by packing them into a few large rows.

Each sender hash-partitions its entries by key and emits one packet of numpy records per target partition (`owner`).
Equal keys are combined map-side, so a partition receives at most two entries per key from a sender, even for hot keys.
Packets are materialised before the shuffle so that a retried task can't partition its rows differently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    to_binary_column,
    mark_run_starts,
    flatten_binary_column,
    argsort_hashes,
    mark_duplicate_runs,
    mix64,
    sum_by_key,
)
from dnsferry.llm.batches import lean_batches, lean_group
from dnsferry.llm.corpus import get_num_partitions
from dnsferry.storage.workspace import Workspace

PACKET_SCHEMA = "owner long, entries binary"
COUNT_LAYOUT = np.dtype([("key", "<i8"), ("count", "<u4")])

_ENTRIES_PER_TASK = 1 << 20
_NO_PARTITION = -1


def get_num_shuffle_partitions(spark: SparkSession, num_entries: int) -> int:
    return get_num_partitions(spark, num_entries, _ENTRIES_PER_TASK)


def make_records(layout: np.dtype, *fields: np.ndarray) -> np.ndarray:
    entries = np.empty(len(fields[0]), layout)
    for name, values in zip(layout.names, fields, strict=True):
        entries[name] = values
    return entries


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches large enough to shuffle efficiently."""
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += len(array)
        if num_buffered >= _ENTRIES_PER_TASK:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def pack_entries(entries: np.ndarray, num_partitions: int) -> dict[str, pa.Array]:
    """Pack `entries` into the columns of `PACKET_SCHEMA`, with one row per non-empty partition."""
    partition_ids = _assign_partitions(entries["key"], num_partitions)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(partition_ids[order]))
    payload = to_binary_column(entries.take(order), np.append(starts, len(entries)))
    return {"owner": pa.array(partition_ids[order[starts]]), "entries": payload}


def unpack_entries(packets: pa.Table | pa.RecordBatch, layout: np.dtype) -> np.ndarray:
    return flatten_binary_column(packets["entries"])[0].view(layout)


def find_shared_key_entries(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    layout: np.dtype,
    estimated_entries: int,
    workspace: Workspace,
) -> DataFrame:
    """Find the records with a non-unique `key` among those that `extract_entries` produces from `df`.

    `estimated_entries` is the approximate number of records produced. Returns a long column for each field of `layout`.
    """
    num_partitions = get_num_shuffle_partitions(df.sparkSession, estimated_entries)

    @lean_batches
    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_arrays(extract_entries(batches)):
            entries = entries.take(argsort_hashes(entries["key"]))
            # Two entries are enough for the reducer to detect a shared key. The rest are known duplicates and skip the shuffle.
            skip_shuffle = np.zeros(len(entries), bool)
            skip_shuffle[2:] = entries["key"][2:] == entries["key"][:-2]
            yield pa.record_batch(
                pack_entries(entries.compress(~skip_shuffle), num_partitions)
            )
            yield pa.record_batch(
                {
                    "owner": [_NO_PARTITION],
                    "entries": [entries.compress(skip_shuffle).tobytes()],
                }
            )

    def to_columns(entries: np.ndarray) -> dict[str, np.ndarray]:
        return {name: entries[name].astype(np.int64) for name in layout.names}

    @lean_group
    def find_duplicates(group: pa.Table) -> pa.Table:
        entries = unpack_entries(group, layout)
        order = argsort_hashes(entries["key"])
        return pa.table(
            to_columns(
                entries.take(
                    order[mark_duplicate_runs(mark_run_starts(entries["key"][order]))]
                )
            )
        )

    @lean_batches
    def unpack_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(to_columns(unpack_entries(batch, layout)))
            for batch in batches
        )

    schema = ", ".join(f"{name} long" for name in layout.names)
    packets = workspace.save(df.mapInArrow(build_packets, PACKET_SCHEMA), "packets")
    duplicates = (
        packets.where(F.col("owner") != _NO_PARTITION)
        .groupBy("owner")
        .applyInArrow(find_duplicates, schema)
    )
    return duplicates.union(
        packets.where(F.col("owner") == _NO_PARTITION).mapInArrow(
            unpack_packets, schema
        )
    )


def sum_packet_counts(packets: DataFrame) -> DataFrame:
    """Sum packets of `COUNT_LAYOUT` into (owner, key, count), with one row per key."""

    def sum_counts(group: pa.Table) -> pa.Table:
        entries = unpack_entries(group, COUNT_LAYOUT)
        keys, counts = sum_by_key(entries["key"], entries["count"].astype(np.int64))
        return pa.table(
            {
                "owner": pa.repeat(group["owner"][0], len(keys)),
                "key": keys,
                "count": counts,
            }
        )

    return (
        packets.select("owner", "entries")
        .groupBy("owner")
        .applyInArrow(sum_counts, "owner long, key long, count long")
    )


def lookup_packet_keys(
    packets: DataFrame, lookup_table: DataFrame, layout: np.dtype
) -> DataFrame:
    """Look up the keys of `COUNT_LAYOUT` packets (sender, owner, entries) in `lookup_table`, which must contain every key.

    Returns (sender, entries), where each record of `layout` holds a key and its `value` from the lookup table.
    """

    def lookup_values(packet_rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        data, offsets = flatten_binary_column(packet_rows["entries"])
        keys = data.view(COUNT_LAYOUT)["key"]
        values = lookup_rows["value"].to_numpy()[
            pd.Index(lookup_rows["key"].to_numpy()).get_indexer(keys)
        ]
        entries = to_binary_column(
            make_records(layout, keys, values), offsets // COUNT_LAYOUT.itemsize
        )
        return pa.table({"sender": packet_rows["sender"], "entries": entries})

    grouped_packets = packets.select("sender", "owner", "entries").groupBy("owner")
    grouped_lookup = lookup_table.select("owner", "key", "value").groupBy("owner")
    return grouped_packets.cogroup(grouped_lookup).applyInArrow(
        lookup_values, "sender long, entries binary"
    )


def _assign_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return ((mix64(keys) >> 32) * num_partitions >> 32).view(np.int64)
