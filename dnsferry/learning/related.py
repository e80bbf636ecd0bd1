"""Find domains that belong to the same application or service from their co-occurrence in sessions.

A session (the `sitting` column) is one client's lookups in a window of a few minutes. A scanner's session can contain
millions of domains, so pairs are pruned using an upper bound on their log-likelihood ratio. Pruning drops no related
pairs, and each pair's origin count is computed exactly from its co-occurrences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.times import MINUTE, time_bucket
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import generate_pairs_by_key, skew_join
from dnsferry.reports.traffic import get_top_n_per_group
from dnsferry.storage.workspace import Workspace

# Sessions with more domains than this are large enough that skipping pair generation pays off. Affects only performance.
_CROWD = 100


def sittings(logs: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return distinct (origin_id, sitting, base_domain) rows, where `sitting` identifies a client and tumbling window."""
    lookups = with_hosts(
        logs.filter(F.col("origin_id").isNotNull() & F.col("ts").isNotNull())
    )
    session_id = F.xxhash64(
        "origin_id", "client_ip", time_bucket(F.col("ts"), window_seconds)
    ).alias("sitting")
    return lookups.select("origin_id", session_id, "base_domain").distinct()


def find_related_domains(
    visits: DataFrame, workspace: Workspace, places: int = 5, min_evidence: float = 20
) -> DataFrame:
    """Return the top `places` related domains for each domain in the output of `sittings`.

    `origins` counts the distinct origins where a pair co-occurred, so one machine alone can't create an association.
    Popular domains co-occur with everything, so `lift` divides that by the count expected from both domains' popularity.
    `evidence` is the log-likelihood ratio of the excess (Dunning, 1993), which is robust to rare coincidences.
    """
    other_domain_counts = (
        visits.groupBy("sitting")
        .agg((F.count("*") - 1).alias("company"))
        .filter("company > 0")
    )
    visits = workspace.save(skew_join(visits, other_domain_counts, "sitting"), "visits")
    domain_stats = visits.groupBy("base_domain").agg(
        F.count("*").alias("sittings"),
        F.count_distinct("origin_id").alias("origins"),
        F.sum("company").cast("double").alias("encounters"),
    )
    domain_stats = workspace.save(domain_stats, "domains")
    [total_cooccurrences] = domain_stats.agg(F.sum("encounters")).first()
    origin_count = F.col("origins")

    def compute_lift(
        observed: Column, left_marginal_col: str, right_marginal_col: str
    ) -> Column:
        return (
            observed
            * F.lit(total_cooccurrences)
            / (F.col(left_marginal_col) * F.col(right_marginal_col))
        )

    def compute_llr(observed: Column, lift: Column) -> Column:
        return F.when(
            (observed > 1) & (lift > 1), 2 * observed * (F.log(lift) - 1 + 1 / lift)
        )

    def is_significant(observed: Column) -> Column:
        return (
            compute_llr(
                observed, compute_lift(observed, "one.encounters", "other.encounters")
            )
            >= min_evidence
        )

    # Every domain in a session has `encounters` >= that session's `company`, which gives an upper bound on the LLR.
    llr_upper_bound = compute_llr(
        origin_count, compute_lift(origin_count, "encounters", "company")
    )
    candidates = workspace.save(
        visits.join(domain_stats, "base_domain").filter(
            llr_upper_bound >= min_evidence
        ),
        "hopeful",
    )
    pairs = _count_cooccurrence_origins(candidates, is_significant, workspace)
    pairs = pairs.withColumn(
        "lift", compute_lift(origin_count, "one.encounters", "other.encounters")
    )
    pairs = pairs.withColumn("evidence", compute_llr(origin_count, F.col("lift")))
    both_directions = F.stack(
        F.lit(2),
        "one.base_domain",
        "other.base_domain",
        "other.base_domain",
        "one.base_domain",
    )
    related = pairs.filter(F.col("evidence") >= min_evidence)
    related = related.select(
        both_directions.alias("base_domain", "related_domain"),
        "origins",
        "lift",
        "evidence",
    )
    return get_top_n_per_group(
        related, ["base_domain"], [F.desc("evidence"), F.asc("related_domain")], places
    )


def _count_cooccurrence_origins(
    visits: DataFrame, is_significant: Callable[[Column], Column], workspace: Workspace
) -> DataFrame:
    """Count the distinct `origins` where domain pairs co-occur, covering at least every pair that passes `is_significant`.

    Origins are ranked by their largest session. Of the origins where a pair co-occurs in a large session, only the
    highest-ranked can be either domain's top origin (`last`). Skipping large sessions at each domain's top origin thus
    avoids self-joining a lone scanner's sessions and leaves at most one origin to check per pair. `one` has fewer sessions.
    """
    origin_id = F.col("origin_id")
    is_large_session = F.col("company") >= _CROWD
    large_sessions = visits.filter(is_large_session)
    origin_ranks = large_sessions.groupBy("origin_id").agg(
        F.max(F.struct("company", "origin_id")).alias("rank")
    )
    top_origins = (
        skew_join(large_sessions, origin_ranks, "origin_id")
        .groupBy("base_domain")
        .agg(F.max("rank").alias("last"))
    )
    visits_to_pair = visits.join(
        workspace.save(top_origins, "lasts"), "base_domain", "left"
    )
    visits_to_pair = visits_to_pair.filter(
        ~is_large_session | (origin_id != F.col("last.origin_id"))
    )
    visits_to_pair = visits_to_pair.select(
        "sitting",
        "origin_id",
        "sittings",
        "base_domain",
        "encounters",
        "origins",
        "last",
    )

    # The LLR increases with a pair's origin count, which can't exceed the origin count of either domain.
    cooccurrences = generate_pairs_by_key(
        visits_to_pair, ["sitting", "origin_id"]
    ).filter(is_significant(F.least("one.origins", "other.origins")))
    both_in_large_sessions = (
        F.col("one.last").isNotNull() & F.col("other.last").isNotNull()
    )
    skipped_origin = F.when(
        both_in_large_sessions, F.least("one.last", "other.last")["origin_id"]
    )
    pairs = (
        cooccurrences.select("one", "other", "origin_id")
        .distinct()
        .groupBy("one", "other")
    )
    pairs = pairs.agg(
        F.count("*").alias("origins"),
        F.bool_and(origin_id != skipped_origin).eqNullSafe(True).alias("is_open"),
    )
    pairs = workspace.save(
        pairs.filter(is_significant(F.col("origins") + F.col("is_open").cast("int"))),
        "pairs",
    )

    unresolved_pairs = pairs.filter("is_open").select(
        "one", "other", "one.base_domain", skipped_origin.alias("origin_id")
    )
    probes = unresolved_pairs.join(
        large_sessions, ["base_domain", "origin_id"]
    ).withColumn("base_domain", F.col("other.base_domain"))
    matches = probes.join(
        large_sessions.select("sitting", "base_domain"),
        ["sitting", "base_domain"],
        "left_semi",
    )
    extra_counts = matches.select("one", "other", F.lit(1).alias("origins")).distinct()
    return (
        pairs.drop("is_open")
        .union(extra_counts)
        .groupBy("one", "other")
        .agg(F.sum("origins").alias("origins"))
    )
