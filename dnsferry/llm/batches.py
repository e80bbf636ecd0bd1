"""Limit the size of Arrow batches between Spark and Python, and release worker memory between tasks.

Batches are allocated off-heap, where no setting limits them. The allocators on both sides cache freed buffers for
reuse, and the JVM does so for every thread that has allocated one. A long job would otherwise retain many copies of
each step's largest batch, plus every Python worker's largest working arrays, long after they are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa

BATCH_BYTES = 1 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
GroupTransform = Callable[[pa.Table], pa.Table]


def lean_batches(step: BatchTransform) -> BatchTransform:
    """Wrap a `mapInArrow` function to emit small batches and release unused memory when the task ends."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(map(_split_batch, step(batches)))
        _release_memory()

    return wrapper


def lean_group(step: GroupTransform) -> GroupTransform:
    """Wrap an `applyInArrow` function to emit small batches and release unused memory after each group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = step(group)
        _release_memory()
        return pa.Table.from_batches(
            chain.from_iterable(map(_split_batch, result.to_batches())), result.schema
        )

    return wrapper


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size fits within `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_batch = max(len(batch) * BATCH_BYTES // max(batch.nbytes, 1), 1)
    return (
        batch.slice(start, rows_per_batch)
        for start in range(0, len(batch), rows_per_batch)
    )


def _release_memory() -> None:
    """Release unused memory from Arrow's default pool and from the system allocator, which NumPy also uses."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
