"""Similarity join over groups of items, with connected components computed without enumerating all similar pairs.

Items with the same keys and traits are collapsed into a group. Groups are joined on their keys and filtered by
their traits before being expanded into item pairs for verification.

A large cluster of near-duplicates would still produce a quadratic number of pairs. To avoid this, each group is
first compared only with the hub (representative item) of each of its keys, which resolves a cluster in about one
comparison per member. Of the remaining pairs, only those that still span different components can change the
result, and all of those are then checked.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.llm.components import get_cross_component_edges, merge_components
from dnsferry.llm.corpus import ScratchWorkspace, hint_shuffle_join, hash_partition_id
from dnsferry.operators.skew import generate_pairs_by_key, skew_join
from dnsferry.storage.workspace import Workspace

_GROUPS_PER_TILE = 1024


class Similarity(NamedTuple):
    """Callbacks that define a similarity join. A posting is a struct of an item's `traits` and a key's `position`."""

    # Maps a posting to a sort key. The posting with the lowest value becomes the hub.
    hub_order: Callable[[Column], Column]
    # Candidate filter on two postings of the same key. Must be true on at least one key for linked items.
    may_link: Callable[[Column, Column], Column]
    # Filters candidate pairs (a, b) of item ids down to those that are linked.
    verified: Callable[[DataFrame], DataFrame]


def find_linked_pairs(
    items: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return each linked pair of the materialised `items` (id, keys, traits) once, as output by `verified`."""
    items = _group_by_profile(items)
    posting_pairs = generate_pairs_by_key(
        _build_postings(items, workspace), ["key"], _GROUPS_PER_TILE
    )
    candidates = posting_pairs.filter(
        similarity.may_link(F.col("one.posting"), F.col("other.posting"))
    )
    group_pairs = (
        candidates.select("one.group", "other.group")
        .union(items.select("group", "group"))
        .toDF("a", "b")
    )
    item_pairs = _expand_group_pairs(group_pairs.distinct(), items)
    return similarity.verified(
        item_pairs.filter("a != b OR value_a < value_b")
        .select("value_a", "value_b")
        .toDF("a", "b")
    )


def find_linked_components(
    items: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return (id, component) for the materialised `items` (id, keys, traits), using any member's id as the label."""
    items = _group_by_profile(items)
    labels = items.select("id", F.col("id").alias("component"))

    # Postings use more disk than the pairs they produce, so delete them before verifying the pairs.
    with ScratchWorkspace(items.sparkSession) as scratch:
        hub_pairs = workspace.save(
            _pair_with_hubs(items, similarity, scratch), "hub_pairs"
        )
    labels = merge_components(labels, similarity.verified(hub_pairs), workspace)

    with ScratchWorkspace(items.sparkSession) as scratch:
        items = items.join(labels, "id").withColumn(
            "group", F.struct("component", F.col("group").alias("profile"))
        )
        remaining_pairs = _find_cross_component_pairs(
            _find_cross_component_postings(items, scratch), items, similarity
        )
        remaining_pairs = remaining_pairs.join(
            hub_pairs.union(hub_pairs.select("b", "a")), ["a", "b"], "left_anti"
        )
        remaining_pairs, num_remaining = workspace.save_counted(
            remaining_pairs, "other_pairs"
        )
    if not num_remaining:
        return labels
    return merge_components(
        labels,
        get_cross_component_edges(similarity.verified(remaining_pairs), labels),
        workspace,
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` (id, value) to both sides of `pairs` (a, b), adding the columns value_a and value_b.

    Put skewed items, which appear in very many pairs, in `b`. Their values are then never replicated in a shuffle,
    and their pairs are shuffled at full size, which adaptive query execution uses to split skewed partitions.
    """
    for side in ("a", "b"):
        pairs = pairs.join(
            hint_shuffle_join(values.select("id", "value").toDF(side, f"value_{side}")),
            side,
        )
    return pairs


def _group_by_profile(items: DataFrame) -> DataFrame:
    """Add a `group` column that hashes each item's profile (keys, traits).

    On a hash collision both profiles still get postings, so it costs extra comparisons but never drops a link.
    """
    return items.select(
        "id", "keys", "traits", F.xxhash64("keys", "traits").alias("group")
    )


def _expand_group_pairs(group_pairs: DataFrame, items: DataFrame) -> DataFrame:
    return join_pair_values(
        group_pairs, items.select("group", "id").toDF("id", "value")
    )


def _build_postings(items: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row (key, group, leader, size, posting) per group and key. `leader` is the group's lowest item id."""
    groups = items.groupBy("group", "keys", "traits").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    exploded = groups.select(
        "group",
        "leader",
        "size",
        "traits",
        F.posexplode("keys").alias("position", "key"),
    )
    posting = F.struct("position", "traits").alias("posting")
    return workspace.save(
        exploded.select("key", "group", "leader", "size", posting), "postings"
    )


def _pair_with_hubs(
    items: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    postings = _build_postings(items, workspace)
    hub = F.min(F.struct(similarity.hub_order(F.col("posting")), "leader", "posting"))
    candidates = skew_join(
        postings, postings.groupBy("key").agg(hub.alias("hub")), "key"
    )
    candidates = candidates.filter(
        similarity.may_link(F.col("posting"), F.col("hub.posting"))
    )
    group_pairs = candidates.select("group", F.col("hub.leader").alias("b")).distinct()
    pairs = skew_join(
        items.select("group", F.col("id").alias("a")), group_pairs, "group"
    )
    return pairs.filter("a != b").select("a", "b")


def _find_cross_component_postings(items: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the postings of keys that span multiple components, with each key's `tiles` and `largest` component.

    Keys with only two items are skipped: one of the two was the hub, so the pair has already been checked.
    """
    postings = _build_postings(items, workspace).withColumn(
        "component", F.col("group.component")
    )
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("count"), F.sum("size").alias("size")
    )
    key_stats = component_stats.groupBy("key").agg(
        ((F.count("*") > 1) & (F.sum("size") > 2)).alias("is_open"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.sum("count") / _GROUPS_PER_TILE).alias("tiles"),
    )
    return workspace.save(
        skew_join(postings, key_stats.filter("is_open").drop("is_open"), "key"),
        "contested",
    )


def _find_cross_component_pairs(
    postings: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs that span two components. A key's largest component is never joined with itself."""
    salted = postings.withColumn("tile", hash_partition_id("group", F.col("tiles")))
    replicated = postings.filter("component != largest").select(
        "key",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.struct("group", "component", "posting").alias("guest"),
    )
    candidates = salted.join(replicated, ["key", "tile"]).filter(
        "component = largest OR component < guest.component"
    )
    candidates = candidates.filter(
        similarity.may_link(F.col("posting"), F.col("guest.posting"))
    )
    group_pairs = candidates.select(
        F.col("group").alias("a"), F.col("guest.group").alias("b")
    ).distinct()
    return (
        _expand_group_pairs(group_pairs, items)
        .select("value_a", "value_b")
        .toDF("a", "b")
    )
