"""Resolve each lookup to its most specific origin, such as a laptop rather than its network."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsferry.storage.workspace import Workspace

# Origin types, ordered from most to least granular.
TYPES_BY_GRANULARITY = (
    36,
    34,
    9,
    11,
    7,
    5,
    19,
    24,
    3,
    15,
    28,
    30,
    21,
    13,
    32,
    1,
    17,
    22,
    26,
)
DEFAULT_TYPE_RANKS = {
    origin_type: rank for rank, origin_type in enumerate(TYPES_BY_GRANULARITY)
}


def type_rank(
    origin_type: Column, ranks: Mapping[int, int] = DEFAULT_TYPE_RANKS
) -> Column:
    """Return the rank of an origin type (lower is more specific), or null if the type is unranked."""
    map_args = ", ".join(
        f"{int(type_id)}, {int(rank)}" for type_id, rank in ranks.items()
    )
    return F.try_element_at(
        F.expr(f"CAST(map({map_args}) AS map<int, int>)"), origin_type
    )


def resolve_origins(
    records: DataFrame, ranks: Mapping[int, int] = DEFAULT_TYPE_RANKS
) -> DataFrame:
    """Add `status`, `origin_id`, `origin_type` and `granularity`, derived from each record's `origins`.

    The entry with the lowest rank is selected, with ties broken by earliest position. The status is 'empty' if
    there are no entries, 'unknown_origin_type' if any entry is unranked, and 'ok' otherwise.
    """
    candidates = F.transform(
        "origins",
        lambda entry, i: _candidate_struct(
            type_rank(entry["origin_type"], ranks), i, entry
        ),
    )
    return _with_resolved_origin(records.withColumn("best", F.array_min(candidates)))


def resolve_origins_by_table(
    records: DataFrame, ranking: DataFrame, workspace: Workspace
) -> DataFrame:
    """Like `resolve_origins`, but take ranks from a table of unique `origin_type` and `granularity`, of any size.

    The selection depends only on the types of a record's entries, so it is computed once per distinct array of types.
    The selections are materialised, and Spark broadcasts them if their actual size allows it.
    """
    records = records.withColumn("types", F.col("origins.origin_type"))
    entries = (
        records.select("types")
        .distinct()
        .select("types", F.posexplode("types").alias("position", "origin_type"))
    )
    ranked = entries.join(
        ranking.select("origin_type", "granularity"), "origin_type", "left"
    )
    best_by_types = ranked.groupBy("types").agg(
        F.min(F.struct("granularity", "position")).alias("choice")
    )
    rank = F.col("choice.granularity")
    position = F.col("choice.position")
    best = F.when(
        position.isNotNull(),
        _candidate_struct(rank, position, F.get("origins", position)),
    )
    joined = records.join(workspace.save(best_by_types, "choices"), "types", "left")
    return _with_resolved_origin(joined.withColumn("best", best)).drop(
        "types", "choice"
    )


def _candidate_struct(rank: Column, position: Column, entry: Column) -> Column:
    """Build a struct ordered by rank, then position. Null ranks sort first, so the minimum exposes any unknown type."""
    return F.struct(
        rank.alias("granularity"),
        position.alias("position"),
        entry["origin_id"].alias("origin_id"),
        entry["origin_type"].alias("origin_type"),
    )


def _with_resolved_origin(records: DataFrame) -> DataFrame:
    best = F.col("best")
    is_ranked = best["granularity"].isNotNull()
    status = (
        F.when(best.isNull(), "empty")
        .when(is_ranked, "ok")
        .otherwise("unknown_origin_type")
    )
    origin_columns = {
        name: F.when(is_ranked, best[name])
        for name in ("origin_id", "origin_type", "granularity")
    }
    return records.withColumns({"status": status, **origin_columns}).drop("best")
