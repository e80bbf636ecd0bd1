"""Infer a customer's network topology from the origins that co-occur in records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.digests import set_digest
from dnsferry.functions.verdicts import THREAT_HANDLINGS
from dnsferry.graphs.components import connected_components
from dnsferry.operators.origins import resolve_origins, type_rank
from dnsferry.operators.skew import skew_join
from dnsferry.session import observe_metrics
from dnsferry.storage.workspace import Workspace


def group_linked_origins(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Group origins into the connected components of their co-occurrence graph.

    Linking each origin in a record to the one with the smallest id gives the same components as linking all pairs.
    """
    ids = F.array_compact("origins.origin_id")
    edges = records.select(F.array_min(ids).alias("a"), ids.alias("ids")).select(
        "a", F.explode("ids").alias("b")
    )
    return connected_components(edges, workspace).toDF(
        "origin_id", "group_id", "group_size"
    )


def build_hierarchy(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Build the device-to-network hierarchy, with each origin's parent, root, depth and descendant count."""
    tree = _with_ancestors(_infer_parents(records, workspace), workspace)
    descendant_counts = (
        tree.select(F.explode("ancestors").alias("origin_id"))
        .groupBy("origin_id")
        .count()
    )
    return tree.join(descendant_counts, "origin_id", "left").select(
        "origin_id",
        "type_rank",
        F.get("ancestors", 0).alias("parent_id"),
        F.coalesce(F.try_element_at("ancestors", F.lit(-1)), "origin_id").alias(
            "root_id"
        ),
        F.size("ancestors").alias("depth"),
        F.coalesce("count", F.lit(0)).alias("descendants"),
    )


def roll_up_threats(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Count threat lookups by each record's most specific origin, and roll the counts up to all its ancestors.

    A high `affected_origins` count for a subnet or network suggests an outbreak rather than isolated infections.
    """
    tree = _with_ancestors(_infer_parents(records, workspace), workspace)
    threat_counts = (
        resolve_origins(records.filter(F.col("handling").isin(*THREAT_HANDLINGS)))
        .groupBy("origin_id")
        .count()
    )
    path_to_root = F.posexplode(F.array_prepend("ancestors", F.col("origin_id"))).alias(
        "steps", "origin_id"
    )
    totals = (
        threat_counts.join(tree, "origin_id")
        .select("count", path_to_root)
        .groupBy("origin_id")
        .agg(
            F.sum(F.when(F.col("steps") == 0, F.col("count")).otherwise(0)).alias(
                "own_threats"
            ),
            F.sum("count").alias("subtree_threats"),
            F.count("*").alias("affected_origins"),
        )
    )
    return tree.select(
        "origin_id", "type_rank", F.get("ancestors", 0).alias("parent_id")
    ).join(totals, "origin_id")


def _infer_parents(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Infer each origin's parent: the most specific coarser origin it co-occurs with, breaking ties by frequency.

    Within a record, only the next coarser level can contain the parent. Most origin lists are duplicates, so they are
    deduplicated and weighted by count. Origins with the same rank and the same lists share a parent, and the smallest
    id among them is preferred as a parent, so only that representative is used to generate candidate pairs.
    """
    origin_lists = records.groupBy("origins").agg(
        F.min("record_id").alias("list_id"), F.count("*").alias("weight")
    )
    entries = origin_lists.select("list_id", "weight", F.inline("origins")).withColumn(
        "rank", type_rank(F.col("origin_type"))
    )
    entries = (
        entries.dropna()
        .groupBy("list_id", "weight", "origin_id")
        .agg(F.min("rank").alias("rank"))
    )
    entries = workspace.save(entries, "entries")
    origins = entries.groupBy("origin_id").agg(
        F.min("rank").alias("type_rank"), set_digest("list_id").alias("lists")
    )
    equivalence_classes = origins.groupBy("type_rank", "lists").agg(
        F.min("origin_id").alias("delegate")
    )
    origins = workspace.save(
        skew_join(origins, equivalence_classes, ["type_rank", "lists"]).drop("lists"),
        "origins",
    )

    representatives = entries.join(origins.filter("origin_id = delegate"), "origin_id")
    next_rank = F.lead("type_rank").over(
        Window.partitionBy("list_id").orderBy("type_rank")
    )
    levels = (
        representatives.select("list_id", "type_rank")
        .distinct()
        .withColumn("candidate_rank", next_rank)
    )
    parent_entries = representatives.select("list_id", "type_rank", "delegate").toDF(
        "list_id", "candidate_rank", "candidate"
    )
    pairs = skew_join(representatives, levels, ["list_id", "type_rank"]).join(
        parent_entries, ["list_id", "candidate_rank"]
    )
    candidates = pairs.groupBy("delegate", "candidate_rank", "candidate").agg(
        F.sum("weight").alias("shared")
    )
    sort_key = F.struct("candidate_rank", -F.col("shared"), "candidate")
    parents = candidates.groupBy("delegate").agg(
        F.min(sort_key)["candidate"].alias("parent_id")
    )
    return skew_join(origins, parents, "delegate", "left")


def _with_ancestors(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace `parent_id` with the path to the root. Pointer jumping doubles the maximum path length each iteration."""
    paths = parents.select(
        "origin_id",
        "type_rank",
        F.array_compact(F.array("parent_id")).alias("ancestors"),
    )
    max_path_length = 1
    while True:
        paths, observation = observe_metrics(paths, longest=F.max(F.size("ancestors")))
        paths = workspace.save(paths, "paths")
        if (observation.get["longest"] or 0) < max_path_length:
            return paths
        path_extensions = paths.filter(F.size("ancestors") > 0).select(
            F.col("origin_id").alias("top"), F.col("ancestors").alias("beyond")
        )
        last_ancestor = F.coalesce(
            F.try_element_at("ancestors", F.lit(-1)), "origin_id"
        )
        paths = (
            paths.withColumn("top", last_ancestor)
            .join(path_extensions, "top", "left")
            .select(
                "origin_id",
                "type_rank",
                F.concat("ancestors", F.coalesce("beyond", F.array())).alias(
                    "ancestors"
                ),
            )
        )
        max_path_length *= 2
