"""Find origins that query similar sets of hosts, indicating cloned machines, device fleets or a shared infection.

Candidate pairs are generated with MinHash LSH and verified against the full host sets, so all reported metrics
are exact. Origins with identical sets are deduplicated to one representative for the search and are always paired.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.digests import set_digest
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import (
    repartition_by_entry_count,
    generate_pairs_by_key,
    repartition_across_cores,
    skew_join,
)
from dnsferry.storage.workspace import Workspace

MIN_SIMILARITY = Fraction(3, 5)
# A pair matches in at least one band with probability 0.98 at MIN_SIMILARITY, and 0.9998 at a similarity of 0.7.
_NUM_BANDS = 48
_HASHES_PER_BAND = 5
_BITS_PER_HASH = 6
# Minimum fraction of signature hashes that must match. The false negative rate at MIN_SIMILARITY is 1 in 10,000.
_MIN_SIGNATURE_AGREEMENT = 0.49
_CLONES_PER_TASK = 1_000
# Signatures of larger host sets are computed across multiple tasks.
_MAX_HOSTS_PER_TASK = 10_000


def find_similar_origins(
    logs: DataFrame, workspace: Workspace, min_hosts: int = 10
) -> DataFrame:
    """Return (origin_a, origin_b, shared_hosts, similarity) for pairs with a Jaccard similarity of at least 0.6.

    Only origins with at least `min_hosts` distinct hosts are compared.
    """
    visits = (
        with_hosts(logs.filter(F.col("origin_id").isNotNull()))
        .select("origin_id", "host")
        .distinct()
    )
    # Co-locate each origin's hosts so that partial aggregation reduces the shuffle size.
    visits = workspace.save(
        visits.hint("rebalance", "origin_id").sortWithinPartitions("origin_id"),
        "visits",
    )
    origin_groups = workspace.save(
        _group_identical_host_sets(visits, min_hosts), "clones"
    )
    representatives = origin_groups.filter(F.col("origin_id") == F.col("model"))
    hosts = workspace.save(
        visits.join(representatives.select("origin_id", "size"), "origin_id"), "hosts"
    )

    candidates = workspace.save(_find_candidate_pairs(hosts, workspace), "candidates")
    self_pairs = representatives.filter(F.col("clones") > 1).select(
        F.col("model").alias("a"),
        F.col("model").alias("b"),
        F.col("size").alias("shared_hosts"),
        F.lit(1.0).alias("similarity"),
    )
    return _expand_representative_pairs(
        _verified(candidates, hosts.drop("size")).unionByName(self_pairs), origin_groups
    )


def _group_identical_host_sets(visits: DataFrame, min_hosts: int) -> DataFrame:
    """Return each origin's host set `size`, plus the count (`clones`) and lowest ID (`model`) of origins with that set."""
    host_sets = visits.groupBy("origin_id").agg(
        F.count("*").alias("size"), set_digest("host").alias("digest")
    )
    host_sets = host_sets.filter(F.col("size") >= min_hosts)
    groups = host_sets.groupBy("size", "digest").agg(
        F.min("origin_id").alias("model"), F.count("*").alias("clones")
    )
    return skew_join(host_sets, groups, ["size", "digest"]).drop("digest")


def _compute_signatures(hosts: DataFrame) -> DataFrame:
    """Compute each origin's MinHash `signature`: one integer per band, packing a few bits from each of its hashes."""
    hashed = hosts.select("origin_id", "size", F.xxhash64("host").alias("hash"))
    # A typical origin has fewer hosts than MinHash values, so shuffle its hosts. For gateways, shuffle partial minima.
    is_small_set = F.col("size") <= _MAX_HOSTS_PER_TASK
    small_sets = repartition_by_entry_count(
        hashed.filter(is_small_set), hosts.count(), "origin_id"
    )
    return _aggregate_minhashes(small_sets).union(
        _aggregate_minhashes(hashed.filter(~is_small_set))
    )


def _aggregate_minhashes(hashed: DataFrame) -> DataFrame:
    hashed = hashed.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(_NUM_BANDS - 1)))
    )
    minhashes = [
        F.min(F.xxhash64("hash", F.col("band") * _HASHES_PER_BAND + i))
        for i in range(_HASHES_PER_BAND)
    ]
    bits = sum(
        minhash.bitwiseAND(_hash_mask(i)) for i, minhash in enumerate(minhashes)
    ).cast("int")
    by_band = hashed.groupBy("origin_id", "size", "band").agg(bits.alias("bits"))
    signature = F.sort_array(F.collect_list(F.struct("band", "bits")))["bits"]
    return by_band.groupBy("origin_id", "size").agg(signature.alias("signature"))


def _hash_mask(index: int) -> int:
    return (1 << _BITS_PER_HASH) - 1 << index * _BITS_PER_HASH


def _find_candidate_pairs(hosts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return distinct pairs that share an LSH bucket and pass the set size and signature agreement filters.

    Popular hosts can put unrelated origins in the same bucket, so a pair must also share one of its rarest hosts,
    which holds for every similar pair. Each origin has many join keys, so the self-join carries only origin IDs, and
    signatures are joined back once per pair.
    """
    signatures = workspace.save(_compute_signatures(hosts), "signatures")
    bands = signatures.select(
        "origin_id", F.posexplode("signature").alias("band", "bits")
    )
    bucket = F.shiftleft(
        F.col("band").cast("bigint"), _HASHES_PER_BAND * _BITS_PER_HASH
    ) + F.col("bits")
    buckets = _filter_shared_keys(
        bands.select("origin_id", bucket.alias("bucket")), "bucket"
    )
    rare_hosts = workspace.save(
        _rarest_hosts(hosts).withColumn("host", F.xxhash64("host")), "rare_hosts"
    )
    join_keys = buckets.join(rare_hosts.hint("merge"), "origin_id").select(
        F.xxhash64("bucket", "host").alias("key"), "origin_id"
    )
    pairs = generate_pairs_by_key(workspace.save(join_keys, "keys"), ["key"]).select(
        "one.origin_id", "other.origin_id"
    )
    pairs = pairs.toDF("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            signatures.toDF(side, f"size_{side}", f"signature_{side}"), side
        )

    def count_matching_hashes(acc: Column, band_xor: Column) -> Column:
        return acc + sum(
            (band_xor.bitwiseAND(_hash_mask(i)) == 0).cast("int")
            for i in range(_HASHES_PER_BAND)
        )

    min_size = F.least("size_a", "size_b")
    max_size = F.greatest("size_a", "size_b")
    band_xors = F.zip_with(
        "signature_a", "signature_b", lambda band_a, band_b: band_a.bitwiseXOR(band_b)
    )
    return pairs.filter(
        (min_size * MIN_SIMILARITY.denominator >= max_size * MIN_SIMILARITY.numerator)
        & F.array_contains(band_xors, 0)
        & (
            F.aggregate(band_xors, F.lit(0), count_matching_hashes)
            >= _MIN_SIGNATURE_AGREEMENT * _NUM_BANDS * _HASHES_PER_BAND
        )
    ).select("a", "b", "size_a", "size_b")


def _filter_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once."""
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1)
    return skew_join(rows, duplicate_keys.hint("merge"), key, "left_semi")


def _rarest_hosts(hosts: DataFrame) -> DataFrame:
    """Return enough of each origin's rarest hosts that any similar set must contain one (prefix filtering).

    Hosts are bucketed into coarse popularity tiers, and each tier is kept or dropped as a whole. The per-origin
    window therefore sorts at most a few thousand tiers instead of every host.
    """
    tier = F.floor(4 * F.log2(F.count("*"))) * 16 + F.pmod(
        F.xxhash64("host"), F.lit(16)
    )
    tiered_hosts = skew_join(
        hosts, hosts.groupBy("host").agg(tier.alias("tier")), "host"
    )
    rarer_host_count = F.sum("count").over(
        Window.partitionBy("origin_id").orderBy("tier")
    ) - F.col("count")
    max_distance = 1 - MIN_SIMILARITY
    tiers = (
        tiered_hosts.groupBy("origin_id", "size", "tier")
        .count()
        .withColumn("rarer", rarer_host_count)
    )
    prefix_tiers = tiers.filter(
        F.col("rarer") * max_distance.denominator
        <= F.col("size") * max_distance.numerator
    )
    return skew_join(
        tiered_hosts, prefix_tiers, ["origin_id", "tier"], "left_semi"
    ).select("origin_id", "host")


def _verified(candidates: DataFrame, visits: DataFrame) -> DataFrame:
    shared_hosts = candidates.join(visits.toDF("a", "host"), "a").join(
        visits.toDF("b", "host"), ["b", "host"]
    )
    pairs = shared_hosts.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared_hosts")
    )
    intersection_size = F.col("shared_hosts")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    similar_pairs = pairs.filter(
        intersection_size * MIN_SIMILARITY.denominator
        >= union_size * MIN_SIMILARITY.numerator
    )
    return similar_pairs.select(
        "a", "b", "shared_hosts", (intersection_size / union_size).alias("similarity")
    )


def _expand_representative_pairs(
    pairs: DataFrame, origin_groups: DataFrame
) -> DataFrame:
    """Expand representative pairs into origin pairs, salting large groups to spread their output across tasks."""
    salt = F.pmod(F.xxhash64("origin_id"), F.ceil(F.col("clones") / _CLONES_PER_TASK))
    left = origin_groups.select("model", "origin_id").toDF("a", "left")
    right = origin_groups.select("model", salt, "origin_id").toDF("b", "block", "right")
    salted_pairs = pairs.join(right.select("b", "block").distinct(), "b").join(
        left, "a"
    )
    origin_pairs = repartition_across_cores(salted_pairs, "b", "block").join(
        right, ["b", "block"]
    )
    return origin_pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("left") < F.col("right"))
    ).select(
        F.least("left", "right").alias("origin_a"),
        F.greatest("left", "right").alias("origin_b"),
        "shared_hosts",
        "similarity",
    )
