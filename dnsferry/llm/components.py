"""Connected components by graph contraction, where each task first solves its own partition of the edges.

Edges are hash-partitioned, so high-degree nodes cause no skew. Each task labels a node with the lowest-ranked node in
its local component, using a pseudo-random ranking, and each node keeps its lowest-ranked label across partitions.
Nodes with the same label are contracted and the process repeats. Even a chain shrinks by a constant factor per round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.arrays import mix64
from dnsferry.llm.batches import lean_group
from dnsferry.llm.corpus import hash_partition_id
from dnsferry.storage.workspace import Workspace

_LINKS_PER_TASK = 1 << 20


def merge_components(
    labels_df: DataFrame, edges_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Relabel `labels_df` (id, component) so that components connected by `edges_df` (a, b) share one of their labels."""
    edges_df, num_edges = workspace.save_counted(edges_df.select("a", "b"), "links")
    label_mappings = []
    while num_edges:
        partitioned_df = edges_df.withColumn(
            "share",
            hash_partition_id(F.struct("a", "b"), -(-num_edges // _LINKS_PER_TASK)),
        )
        label_mappings.append(
            workspace.save(
                _assign_component_labels(partitioned_df, seed=len(label_mappings)),
                "renaming",
            )
        )
        edges_df, num_edges = workspace.save_counted(
            get_cross_component_edges(edges_df, label_mappings[-1]), "links"
        )
    if not label_mappings:
        return labels_df
    resolved_df = label_mappings.pop()
    for mapping_df in [*reversed(label_mappings), labels_df]:
        joined_df = mapping_df.join(
            resolved_df.toDF("component", "later"), "component", "left"
        )
        resolved_df = workspace.save(
            joined_df.select("id", F.coalesce("later", "component").alias("component")),
            "labels",
        )
    return resolved_df


def get_cross_component_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Map edge endpoints through `labels_df` (id, component) and return the distinct edges between components."""
    for endpoint in ("a", "b"):
        edges_df = (
            edges_df.join(labels_df.withColumnRenamed("id", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _assign_component_labels(partitioned_df: DataFrame, seed: int) -> DataFrame:
    @lean_group
    def label_partition(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        ranks, first_indices, node_indices = np.unique(
            mix64(mix64(endpoints) + seed).view(np.int64), True, True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(first_indices), *node_indices.reshape(2, -1))
        return pa.table({"id": nodes, "component": nodes[roots], "turn": ranks[roots]})

    local_labels_df = partitioned_df.groupBy("share").applyInArrow(
        label_partition, "id long, component long, turn long"
    )
    return local_labels_df.groupBy("id").agg(
        F.min_by("component", "turn").alias("component")
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using tree hooking and path compression."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_cross_component = roots[src] != roots[dst]
        src = roots[src[is_cross_component]]
        dst = roots[dst[is_cross_component]]
    return roots
