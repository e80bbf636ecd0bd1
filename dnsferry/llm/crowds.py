"""Find edges in large buckets, whose texts share a key but are not all similar, such as lines that quote one passage.

Materialising the pairs as rows would shuffle two texts per pair. Instead, each bucket is split into tiles and each tile
pair is assigned to a task, which compares the texts and returns only the edges that merge components. The number of
comparisons is still quadratic for a bucket of dissimilar texts, but is spread over all tasks, each with bounded input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import (
    mark_run_starts,
    flatten_list_column,
    lengths_to_offsets,
    ragged_indices,
    find_runs,
)
from dnsferry.llm.batches import lean_group
from dnsferry.llm.components import find_component_roots
from dnsferry.llm.corpus import hint_shuffle_join, get_num_partitions, hash_partition_id
from dnsferry.llm.edits import EncodedTexts
from dnsferry.session import observe_metrics
from dnsferry.storage.workspace import Workspace

# Maps the length of the longer text in each pair to the pair's maximum edit distance.
EditLimit = Callable[[np.ndarray], np.ndarray]

_TEXTS_PER_TILE = 1024
_BYTES_PER_TASK = 1 << 23
_BYTES_PER_ROW = 64
_PAIR_BATCH_SIZE = 1 << 16


def find_large_bucket_edges(
    buckets: DataFrame, texts: DataFrame, edit_limit: EditLimit, workspace: Workspace
) -> DataFrame:
    """Return edges (a, b) that merge the components of `buckets` (key, size, id, component) as all matches in a key would.

    `texts` (id, value) has one row per member, and `size` is the number of members of a key.
    """
    bucket = F.struct("key", F.ceil(F.col("size") / _TEXTS_PER_TILE).alias("tiles"))
    members = buckets.groupBy("id").agg(
        F.min("component").alias("component"), F.collect_list(bucket).alias("crowds")
    )
    num_replicas = F.aggregate(
        "crowds", F.lit(0).cast("long"), lambda acc, x: acc + x["tiles"]
    )
    shuffle_bytes = F.sum(
        num_replicas * (F.octet_length("value") + 8 * F.size("crowds") + _BYTES_PER_ROW)
    )
    members, observation = observe_metrics(
        members.join(hint_shuffle_join(texts.select("id", "value")), "id"),
        sent=shuffle_bytes,
    )
    members = workspace.save(members, "crowd_members")
    num_partitions = get_num_partitions(
        members.sparkSession, observation.get["sent"], _BYTES_PER_TASK
    )

    tiled = members.select("*", F.inline("crowds")).withColumn(
        "tile", hash_partition_id("id", F.col("tiles"))
    )
    tiled = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pair_rows = tiled.select(
        "id",
        "component",
        "value",
        "key",
        (F.least("tile", "other") * F.col("tiles") + F.greatest("tile", "other")).alias(
            "meeting"
        ),
        F.sign(F.col("tile") - F.col("other")).cast("byte").alias("side"),
        F.filter("crowds.key", lambda key: key < F.col("key")).alias("earlier"),
    )
    partitioned = tile_pair_rows.withColumn(
        "share", hash_partition_id(F.struct("key", "meeting"), num_partitions)
    ).repartition(num_partitions, "share")
    return partitioned.groupBy("share").applyInArrow(
        lean_group(lambda group: _find_spanning_edges(group, edit_limit)),
        "a long, b long",
    )


def _find_spanning_edges(group: pa.Table, edit_limit: EditLimit) -> pa.Table:
    """Return at most one edge per component, skipping pairs that earlier edges already connect."""
    _, first_rows, text_idx = np.unique(
        group["id"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = EncodedTexts(group["value"].take(first_rows).to_pylist())
    component_ids, component_idx = np.unique(
        group["component"].to_numpy()[first_rows], return_inverse=True
    )
    roots = np.arange(len(component_ids))
    max_edits = edit_limit(texts.lengths)
    for pairs in _iter_candidate_pairs(
        group, component_idx[text_idx], texts.lengths[text_idx], max_edits[text_idx]
    ):
        pairs = text_idx[pairs]
        pairs = pairs[:, np.not_equal(*roots[component_idx[pairs]])]
        pairs = pairs[:, texts.within_edits(*pairs, max_edits[pairs].max(axis=0))]
        roots = find_component_roots(len(component_ids), *roots[component_idx[pairs]])[
            roots
        ]
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"a": component_ids[roots[is_merged]], "b": component_ids[is_merged]}
    )


def _iter_candidate_pairs(
    group: pa.Table, component: np.ndarray, length: np.ndarray, max_edits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs that share a tile pair, belong to different components and pass the length filter."""
    key, tile_pair, side = (
        group[name].to_numpy() for name in ("key", "meeting", "side")
    )
    order = np.lexsort((length, tile_pair, key))
    side = side[order]
    component = component[order]
    length = length[order]
    max_edits = max_edits[order]
    block_ids = np.cumsum(
        mark_run_starts(key[order]) | mark_run_starts(tile_pair[order])
    )
    key_masks = _build_key_bitmasks(
        group["earlier"].combine_chunks().take(order), block_ids
    )
    # Rows in a block (one tile pair of one key) are sorted by length, so each is paired with a window of preceding rows.
    sort_keys = block_ids << 32 | length
    window_sizes = np.arange(len(order)) - np.searchsorted(
        sort_keys, sort_keys - max_edits
    )
    buffer, num_buffered = [], 0
    for start, size in zip(
        *find_runs(
            mark_run_starts(lengths_to_offsets(window_sizes)[:-1] // _PAIR_BATCH_SIZE)
        ),
        strict=True,
    ):
        left, offset = ragged_indices(window_sizes[start : start + size])
        left, right = left + start, left + start - 1 - offset
        is_candidate = (
            (component[left] != component[right])
            & (key_masks[left] & key_masks[right] == 0)
            & (side[left] == -side[right])
        )
        buffer.append(order[np.stack([left[is_candidate], right[is_candidate]])])
        num_buffered += is_candidate.sum()
        if num_buffered >= _PAIR_BATCH_SIZE:
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer, axis=1)


def _build_key_bitmasks(
    earlier_keys: pa.ListArray, block_ids: np.ndarray
) -> np.ndarray:
    """Build row bitmasks of each block's 64 most frequent `earlier_keys`. Rows sharing a bit are compared under an earlier key."""
    keys, offsets = flatten_list_column(earlier_keys)
    row_idx = np.repeat(np.arange(len(block_ids)), np.diff(offsets))
    masks = np.zeros(len(block_ids), np.uint64)
    block_keys = block_ids[row_idx] << 32 | keys.dictionary_encode().indices.to_numpy()
    distinct, key_idx, counts = np.unique(
        block_keys, return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(distinct), np.uint64)
    ranks[np.argsort((distinct >> 32 << 32) - counts)] = ragged_indices(
        find_runs(mark_run_starts(distinct >> 32))[1]
    )[1]
    np.bitwise_or.at(
        masks, row_idx, ((ranks < 64).astype(np.uint64) << (ranks & 63))[key_idx]
    )
    return masks
