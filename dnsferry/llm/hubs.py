"""Connected components of texts that share a blocking key and are within an edit distance threshold.

Each text is first compared with the hub (representative) of each of its keys, which resolves near-duplicates in about
one comparison each. A key's other members, its spokes, are then compared within tasks if they could still merge two
components. No step materialises a row for every pair of a key's members, and no matching pair is missed.

Per-key aggregations use only primitive numeric types, as taking the minimum of a struct would make Spark sort all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import mark_run_starts, find_runs
from dnsferry.llm.batches import coalesce_batches, lean_group
from dnsferry.llm.components import merge_components
from dnsferry.llm.corpus import (
    BROADCAST_WORDS,
    UncompressedWorkspace,
    hint_shuffle_join,
    filter_by_doc_ids,
    get_num_partitions,
    hash_partition_id,
)
from dnsferry.llm.crowds import find_large_bucket_edges
from dnsferry.llm.edits import WIDE_BAND_THRESHOLD, EncodedTexts, within_edits
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

_LARGE_BUCKET_THRESHOLD = 32
_SPOKES_PER_TASK = 1 << 18
# Size in bytes of a batch of pairs. Vectorised comparison is only efficient on large batches.
_COMPARISON_BATCH_BYTES = 1 << 23


class EditDistanceThreshold(Protocol):
    """The maximum edit distance between two texts, computed on Spark columns or on numpy arrays."""

    def allowed_edits(self, left_length: Column, right_length: Column) -> Column: ...

    def edit_limit(self, longer_length: np.ndarray) -> np.ndarray: ...


def cluster_by_edit_distance(
    texts: DataFrame,
    blocking_keys: DataFrame,
    threshold: EditDistanceThreshold,
    workspace: Workspace,
) -> DataFrame:
    """Return (id, component) for each of the materialised `texts` (id, value, length, copies) that matches another text.

    `blocking_keys` (id, keys) lists the distinct keys of each text. A component's label is the id of an arbitrary member.
    """
    num_texts = texts.count()
    # Postings use more disk than the pairs derived from them, so delete them before verifying the pairs.
    with UncompressedWorkspace(texts.sparkSession) as postings_scratch:
        postings = texts.join(hint_shuffle_join(blocking_keys), "id").select(
            "keys", F.struct("id", "length", "copies").alias("posting")
        )
        pairs, spokes = _pair_with_hubs(
            postings_scratch.save(postings, "postings"), threshold, postings_scratch
        )
        pairs, spokes = workspace.save(pairs, "hub_pairs"), workspace.save(
            spokes, "spokes"
        )

    # Join the hubs last so that each hub's text is shuffled once rather than once per pair.
    text_pairs = pairs
    for id_col in ("a", "b"):
        side_texts = _prefilter_texts(
            texts, num_texts, pairs.select(F.col(id_col).alias("id")), workspace
        )
        text_pairs = text_pairs.join(
            hint_shuffle_join(side_texts.toDF(id_col, f"value_{id_col}")), id_col
        )
    labels = _label_components(
        _filter_by_edit_distance(text_pairs, threshold), workspace
    )

    with UncompressedWorkspace(texts.sparkSession) as spokes_scratch:
        spokes = spokes.join(hint_shuffle_join(labels), "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        candidates, num_candidates = workspace.save_counted(
            _find_cross_component_spokes(
                spokes_scratch.save(spokes, "spokes"), threshold
            ),
            "rivals",
        )
    if not num_candidates:
        return labels
    edges = find_large_bucket_edges(
        candidates,
        _prefilter_texts(texts, num_texts, candidates, workspace),
        threshold.edit_limit,
        workspace,
    )
    return _label_components(edges.union(labels.filter("id != component")), workspace)


def _pair_with_hubs(
    postings: DataFrame, threshold: EditDistanceThreshold, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the text-hub pairs (a, b) that pass the length filter, and the spokes (key, size, id, length).

    A key's hub is its text with the most copies. A key with two texts yields only a pair. `size` counts a key's spokes.
    """

    def passes_length_filter(left_col: str, right_col: str) -> Column:
        return F.abs(F.col(left_col) - F.col(right_col)) <= threshold.allowed_edits(
            F.col(left_col), F.col(right_col)
        )

    members = postings.select(F.explode("keys").alias("key"), "posting.*")
    rank = F.shiftrightunsigned("id", 24) - F.shiftleft(
        F.least("copies", F.lit(1 << 22)).cast("long"), 40
    )
    ranked = members.withColumn("rank", rank).groupBy("key")
    buckets = ranked.agg(
        (F.count("*") - 1).alias("size"),
        F.min_by("id", "rank").alias("hub"),
        F.min_by("length", "rank").alias("hub_length"),
        F.bit_xor("id").alias("ids"),
        F.sum("length").alias("lengths"),
    )
    buckets = buckets.withColumn(
        "spoke_lengths", F.col("lengths") - F.col("hub_length")
    )
    buckets = buckets.filter(
        (F.col("size") > 1)
        | (F.col("size") == 1) & passes_length_filter("hub_length", "spoke_lengths")
    )
    buckets = workspace.save(
        buckets.select("key", "size", "hub", "hub_length", "ids"), "hubs"
    )
    spokes = (
        members.drop("copies")
        .join(hint_shuffle_join(buckets.filter("size > 1").drop("ids")), "key")
        .filter("id != hub")
    )
    hub = F.when(passes_length_filter("length", "hub_length"), F.col("hub")).alias(
        "hub"
    )
    spokes = workspace.save(spokes.select("key", "size", "id", "length", hub), "spokes")
    single_spoke_pairs = buckets.filter("size = 1").select(
        F.col("ids").bitwiseXOR(F.col("hub")), "hub"
    )
    pairs = (
        spokes.filter("hub IS NOT NULL").select("id", "hub").union(single_spoke_pairs)
    )
    return pairs.toDF("a", "b").distinct(), spokes.drop("hub")


def _find_cross_component_spokes(
    spokes: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    """Return (key, size, id, component) for the materialised `spokes` that may match a same-key spoke in another component."""

    @lean_group
    def filter_candidates(group: pa.Table) -> pa.Table:
        """Filter by length. Once sorted, each spoke only needs checking against the nearest of another component on each side."""
        group = group.take(
            np.lexsort((group["length"].to_numpy(), group["key"].to_numpy()))
        )
        key, component, length = (
            group[name].to_numpy() for name in ("key", "component", "length")
        )
        starts, sizes = find_runs(mark_run_starts(key) | mark_run_starts(component))
        min_length = length - threshold.edit_limit(length)
        is_candidate = np.zeros(len(group), bool)
        for nearest in (starts - 1, starts + sizes):
            neighbour = np.repeat(nearest.clip(0, len(group) - 1), sizes)
            has_similar_length = (length >= min_length[neighbour]) & (
                length[neighbour] >= min_length
            )
            is_candidate |= (
                has_similar_length
                & (key == key[neighbour])
                & (component != component[neighbour])
            )
        return group.select(["key", "size", "id", "component"]).filter(is_candidate)

    is_large_bucket = F.col("size") >= _LARGE_BUCKET_THRESHOLD
    num_partitions = get_num_partitions(
        spokes.sparkSession, spokes.count(), _SPOKES_PER_TASK
    )
    partitioned = (
        spokes.filter(~is_large_bucket)
        .withColumn("share", hash_partition_id("key", 8 * num_partitions))
        .repartition(num_partitions, "share")
    )
    small_bucket_candidates = partitioned.groupBy("share").applyInArrow(
        filter_candidates, "key long, size long, id long, component long"
    )
    large_bucket_spokes = spokes.filter(is_large_bucket).select(
        *small_bucket_candidates.columns
    )
    bucket_flags = large_bucket_spokes.groupBy("key").agg(
        (F.min("component") != F.max("component")).alias("is_open")
    )
    return small_bucket_candidates.union(
        skew_join(
            large_bucket_spokes,
            hint_shuffle_join(bucket_flags.filter("is_open")),
            "key",
            "left_semi",
        )
    )


def _label_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    edges = workspace.save(edges, "links")
    vertices = edges.select("a").union(edges.select("b")).distinct()
    return merge_components(
        vertices.select("a", "a").toDF("id", "component"), edges, workspace
    )


def _prefilter_texts(
    texts: DataFrame, num_texts: int, ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Filter `texts` to `ids` using a broadcast bitmap sized from `num_texts`. Slot collisions give a few false positives."""
    slot = F.pmod("id", F.lit(min(16 * num_texts + 1, 64 * BROADCAST_WORDS))).alias(
        "doc_id"
    )
    return filter_by_doc_ids(
        texts.select("id", "value", slot), ids.select(slot), workspace
    ).drop("doc_id")


def _filter_by_edit_distance(
    pairs: DataFrame, threshold: EditDistanceThreshold
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _COMPARISON_BATCH_BYTES):
            ids, sides = np.concatenate([batch["a"], batch["b"]]), [
                batch["value_a"],
                batch["value_b"],
            ]
            _, first_rows, text_idx = np.unique(
                ids, return_index=True, return_inverse=True
            )
            texts = EncodedTexts(pa.concat_arrays(sides).take(first_rows).to_pylist())
            text_idx = text_idx.reshape(2, -1)
            max_edits = threshold.edit_limit(texts.lengths[text_idx].max(axis=0))
            is_match, is_wide_band = (
                np.zeros(len(batch), bool),
                max_edits >= WIDE_BAND_THRESHOLD,
            )
            is_match[~is_wide_band] = texts.within_edits(
                *text_idx[:, ~is_wide_band], max_edits[~is_wide_band]
            )
            is_match[is_wide_band] = texts.align_within(
                *text_idx[:, is_wide_band], max_edits[is_wide_band]
            )
            is_wide_band &= ~is_match
            is_match[is_wide_band] = within_edits(
                *(side.filter(is_wide_band).to_pylist() for side in sides),
                max_edits[is_wide_band],
            )
            yield batch.select(["a", "b"]).filter(is_match)

    return pairs.mapInArrow(verify_pairs, "a long, b long")
