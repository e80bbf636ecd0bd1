"""Campaign detection: cluster malicious domains by their shared victims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.digests import set_digest
from dnsferry.functions.verdicts import THREAT_HANDLINGS
from dnsferry.graphs.components import connected_components
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import skew_join
from dnsferry.storage.workspace import Workspace

# Number of victim pairs sampled by hash per domain. More pairs reduce later comparisons but never change the result.
_SEED_VICTIM_PAIRS = 4


def detect_campaigns(logs: DataFrame, workspace: Workspace) -> DataFrame:
    """Cluster malicious domains into connected components, linking domains that share at least two victims.

    A self-join on victim would be quadratic for a gateway that queries every domain, or for a botnet in which all
    victims query all domains. Most edges are therefore found first in linear time. Only domains still in different
    groups are then compared, without joining on gateways (see `_find_cross_group_edges`). The result is exact.
    """
    hits = _filter_threat_lookups(logs).select("base_domain", "origin_id").distinct()
    degrees = hits.groupBy("origin_id").agg(F.count("*").alias("degree"))
    hits = workspace.save(skew_join(hits, degrees, "origin_id"), "hits")
    top_victims = hits.groupBy("base_domain").agg(
        F.max(F.struct("degree", "origin_id")).alias("busiest")
    )
    non_top_hits = skew_join(hits, top_victims, "base_domain").filter(
        F.col("origin_id") != F.col("busiest.origin_id")
    )
    non_top_hits = workspace.save(non_top_hits, "lesser_hits")

    seed_components = connected_components(
        _build_seed_edges(hits, non_top_hits), workspace
    )
    groups = workspace.save(
        seed_components.select("node", "component").toDF("base_domain", "group"),
        "groups",
    )
    candidate_hits = _get_cross_group_hits(
        non_top_hits.join(groups, "base_domain"), workspace
    )
    members = _merge_groups(
        groups, _find_cross_group_edges(candidate_hits, hits), workspace
    )
    totals = (
        hits.join(members, "base_domain")
        .groupBy("campaign")
        .agg(
            F.count_distinct("base_domain").alias("campaign_domains"),
            F.count_distinct("origin_id").alias("campaign_victims"),
        )
    )
    return skew_join(members, totals, "campaign").select("base_domain", *totals.columns)


def compute_campaign_spread(
    logs: DataFrame, members: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Compute counts, time range and first victim per tenant for each multi-domain campaign from `detect_campaigns`."""
    hits = skew_join(
        _filter_threat_lookups(logs),
        members.filter(F.col("campaign_domains") > 1),
        "base_domain",
    )
    earliest_hit = F.min(F.when(F.col("ts").isNotNull(), F.struct("ts", "origin_id")))
    return (
        hits.join(tenants, "origin_id")
        .groupBy("campaign", "tenant_id")
        .agg(
            F.count("*").alias("lookups"),
            F.count_distinct("origin_id").alias("victims"),
            F.count_distinct("base_domain").alias("domains"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            earliest_hit["origin_id"].alias("first_victim"),
        )
    )


def _filter_threat_lookups(logs: DataFrame) -> DataFrame:
    """Filter to lookups of malicious domains with a non-null origin, and add `base_domain`."""
    return with_hosts(
        logs.filter(
            F.col("handling").isin(*THREAT_HANDLINGS) & F.col("origin_id").isNotNull()
        )
    )


def _build_seed_edges(hits: DataFrame, non_top_hits: DataFrame) -> DataFrame:
    """Build a star graph over the domains that share each blocking key, plus a self-loop for every domain.

    Blocking keys are victim pairs: a domain's top (highest-degree) victim paired with each of its other victims,
    plus a few pairs sampled by hash, which tend to match for domains with many victims in common.
    """
    top_pairs = non_top_hits.select(
        "base_domain", F.array("busiest.origin_id", "origin_id").alias("pair")
    )
    hashes = [
        F.xxhash64("origin_id", F.lit(seed)) for seed in range(_SEED_VICTIM_PAIRS)
    ]
    samples = F.array(
        *(F.array(F.min_by("origin_id", h), F.max_by("origin_id", h)) for h in hashes)
    )
    sampled_pairs = (
        hits.groupBy("base_domain")
        .agg(F.explode(samples).alias("pair"))
        .filter(F.col("pair")[0] != F.col("pair")[1])
    )
    victim_pairs = top_pairs.unionByName(sampled_pairs)
    star_edges = skew_join(
        victim_pairs,
        victim_pairs.groupBy("pair").agg(F.min("base_domain").alias("hub")),
        "pair",
    )
    return (
        star_edges.select("hub", "base_domain")
        .union(hits.select("base_domain", "base_domain"))
        .toDF("a", "b")
    )


def _find_cross_group_edges(non_top_hits: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the group pairs (a, b) where a domain in one shares at least two victims with a domain in the other.

    Of two shared victims, the lower-degree one cannot be either domain's top (highest-degree) victim. It is
    therefore enough to join on non-top victims, which excludes gateways. Two domains are linked if they match
    at least twice, or if they match once and one is also queried by the other's top victim.
    """
    candidates = non_top_hits.select("origin_id", "group", "base_domain", "busiest")
    left, right = (
        candidates.toDF("origin_id", side, f"domain_{side}", f"busiest_{side}")
        for side in "ab"
    )
    group_pairs = left.join(
        right.select("origin_id", "b").distinct(), "origin_id"
    ).filter(F.col("a") < F.col("b"))
    domain_pairs = group_pairs.join(right, ["origin_id", "b"])
    domain_pairs = domain_pairs.groupBy(
        *(name for name in domain_pairs.columns if name != "origin_id")
    ).count()

    a_has_max_degree = F.col("busiest_a") >= F.col("busiest_b")
    join_keys = {
        "base_domain": F.when(a_has_max_degree, F.col("domain_a")).otherwise(
            F.col("domain_b")
        ),
        "origin_id": F.least("busiest_a", "busiest_b")["origin_id"],
    }
    joined = domain_pairs.withColumns(join_keys).join(hits, list(join_keys), "left")
    return (
        joined.filter((F.col("count") > 1) | F.col("degree").isNotNull())
        .select("a", "b")
        .distinct()
    )


def _get_cross_group_hits(non_top_hits: DataFrame, workspace: Workspace) -> DataFrame:
    """Return hits on victims shared across groups, deduplicating domains by group, top victim and shared victims.

    A machine that belongs to two botnets then produces a few domain pairs rather than the full cross product.
    """
    victims = non_top_hits.select(
        "group", F.explode(F.array("origin_id", "busiest.origin_id")).alias("origin_id")
    )
    victim_flags = victims.groupBy("origin_id").agg(
        (F.min("group") != F.max("group")).alias("shared")
    )
    shared_hits = workspace.save(
        skew_join(non_top_hits, victim_flags.filter("shared"), "origin_id"), "border"
    )
    digests = shared_hits.groupBy("base_domain", "group", "busiest").agg(
        set_digest("origin_id").alias("victims")
    )
    representatives = digests.groupBy("group", "busiest", "victims").agg(
        F.min("base_domain").alias("base_domain")
    )
    return workspace.save(
        shared_hits.join(representatives, "base_domain", "left_semi"), "delegates"
    )


def _merge_groups(
    groups: DataFrame, cross_group_edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge connected groups, assigning each domain the smallest group id in its component as its `campaign`."""
    components = connected_components(cross_group_edges, workspace).withColumnRenamed(
        "node", "group"
    )
    campaign = F.coalesce("component", "group").alias("campaign")
    return workspace.save(
        skew_join(groups, components, "group", "left").select("base_domain", campaign),
        "members",
    )
