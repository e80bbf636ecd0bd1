"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018): each
node is labelled with a nearby node of low pseudo-random priority, nodes with the same label are merged, and
the process repeats on the contracted graph. A star collapses in one iteration and a chain shrinks by a constant
factor, so the iteration count is logarithmic and each iteration is cheaper than the last. Neighbours are only
aggregated to a minimum and never collected, so even a hub with a third of all edges does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each node of the undirected `edges` (a, b) with its component's smallest node id and size.

    Returns (node, component, size). An isolated node needs a self-loop to be included.
    """
    edges = workspace.save(_to_undirected_edges(edges), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    remaining_edges = edges.filter(F.col("a") != F.col("b"))
    label_mappings = []
    while True:
        labels = workspace.save(
            _assign_contraction_labels(remaining_edges, seed=len(label_mappings)),
            "renaming",
        )
        label_mappings.append(labels)
        remaining_edges, edge_count = workspace.save_counted(
            _contract_edges(remaining_edges, labels), "links"
        )
        if edge_count == 0:
            break

    final_labels = label_mappings.pop()
    for previous_labels in [
        *reversed(label_mappings),
        nodes.withColumn("name", F.col("node")),
    ]:
        final_labels = _compose_label_mappings(previous_labels, final_labels)
    members = workspace.save(final_labels, "members")
    components = members.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, components, "name").select("node", "component", "size")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _assign_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum-priority neighbour, or with that neighbour's own minimum if it is lower."""

    def with_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("priority"), F.col(node).alias("id")
        )

    directions = [
        F.struct(F.col(src).alias("node"), with_priority(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    first_hop = (
        edges.select(F.inline(F.array(*directions)))
        .groupBy("node")
        .agg(F.min("other").alias("first"))
    )
    second_hop = first_hop.select(
        F.col("node").alias("via"), F.col("first").alias("second")
    )
    two_hops = skew_join(
        first_hop.withColumn("via", F.col("first.id")), second_hop, "via"
    )
    return two_hops.select("node", F.least("first", "second")["id"].alias("name"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = (
            edges.join(labels.withColumnRenamed("node", side), side)
            .drop(side)
            .withColumnRenamed("name", side)
        )
    return _to_undirected_edges(edges.filter(F.col("a") != F.col("b")))


def _compose_label_mappings(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Compose two label mappings. A label missing from `next_labels` already covers a whole component and is kept."""
    lookup = next_labels.select(
        F.col("node").alias("name"), F.col("name").alias("later_name")
    )
    return skew_join(labels, lookup, "name", "left").select(
        "node", F.coalesce("later_name", "name").alias("name")
    )
