"""Detect anomalous origins by comparing daily activity with their own history and with peers in their organisation."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.domains import host_name
from dnsferry.functions.ids import parse_org_id, origin_number
from dnsferry.functions.times import utc_day
from dnsferry.functions.verdicts import is_threat
from dnsferry.operators.skew import skew_join
from dnsferry.reports.threats import TXT_RECORD
from dnsferry.storage.workspace import Workspace

SIGNALS = ("lookups", "hosts", "nxdomain_lookups", "threat_lookups", "txt_lookups")

# Added to every log-scale variance so that a single lookup doesn't score as an anomaly against a constant baseline.
_VARIANCE_FLOOR = 0.25


def aggregate_daily_signals(logs: DataFrame) -> DataFrame:
    """Aggregate `SIGNALS` per origin and UTC day, using the delivery time for lookups without a timestamp."""
    lookups = logs.filter(F.col("origin_id").isNotNull())
    return lookups.groupBy(
        "origin_id", utc_day(F.coalesce("ts", "batch_hour")).alias("day")
    ).agg(
        F.count("*").alias("lookups"),
        F.count_distinct(host_name(F.col("qname"))).alias("hosts"),
        F.count_if(F.col("handling") == "nxdomain").alias("nxdomain_lookups"),
        F.count_if(is_threat(F.col("handling"))).alias("threat_lookups"),
        F.count_if(F.col("qtype") == TXT_RECORD).alias("txt_lookups"),
    )


def score_origin_anomalies(
    daily_signals: DataFrame, identities: DataFrame, workspace: Workspace
) -> DataFrame:
    """Score the output of `aggregate_daily_signals` and rank origins within each day. Ties share a rank.

    Each log-scaled signal is converted to z-scores against the origin's earlier days (`own_score`) and against
    the other origins in its organisation that day (`peer_score`). Only positive deviations count.
    `score` is the geometric mean of the two, so consistently busy servers and organisation-wide spikes both
    score low. If only one baseline is available, half of its score is used. `main_signal` names the signal
    with the largest deviation, as a starting point for triage.
    """
    by_origin = identities.groupBy(origin_number(F.col("origin_id")).alias("origin_id"))
    origin_days = daily_signals.join(
        by_origin.agg(F.min(parse_org_id(F.col("org_id"))).alias("org_key")),
        "origin_id",
        "left",
    )
    origin_days = workspace.save(
        origin_days.withColumns(
            {f"own_{name}": _historical_z_score(name) for name in SIGNALS}
        ),
        "days",
    )

    moments = [
        F.struct(F.sum(F.log1p(name)), F.sum(F.log1p(name) ** 2)).alias(f"org_{name}")
        for name in SIGNALS
    ]
    org_stats = origin_days.groupBy("org_key", "day").agg(
        (F.count("*") - 1).alias("peers"), *moments
    )
    z_scores = skew_join(origin_days, org_stats, ["org_key", "day"], "left")
    z_scores = z_scores.withColumns(
        {f"peer_{name}": _peer_z_score(name) for name in SIGNALS}
    )

    own_score = F.col("own_score")
    peer_score = F.col("peer_score")
    score = F.coalesce(
        F.sqrt(own_score * peer_score), own_score / 2, peer_score / 2, F.lit(0.0)
    )
    scored = z_scores.withColumns(
        {"own_score": _signal_l2_norm("own"), "peer_score": _signal_l2_norm("peer")}
    )
    score_cols = [
        F.round(score, 3).alias("score"),
        own_score,
        peer_score,
        _main_signal(),
    ]
    return _with_daily_rank(
        workspace.save(
            scored.select("day", "origin_id", "org_key", *score_cols, *SIGNALS),
            "scores",
        )
    )


def _positive_z_score(signal: str, mean: Column, variance: Column) -> Column:
    deviation = F.log1p(signal) - mean
    return (deviation + F.abs(deviation)) / 2 / F.sqrt(variance + _VARIANCE_FLOOR)


def _historical_z_score(signal: str) -> Column:
    history_window = (
        Window.partitionBy("origin_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _positive_z_score(
        signal,
        F.avg(F.log1p(signal)).over(history_window),
        F.var_pop(F.log1p(signal)).over(history_window),
    )


def _peer_z_score(signal: str) -> Column:
    """Compute a leave-one-out z-score within the organisation, so an outlier can't inflate its own baseline."""
    value = F.log1p(signal)
    org_sums = F.col(f"org_{signal}")
    mean = F.try_divide(org_sums["col1"] - value, F.col("peers"))
    mean_square = F.try_divide(org_sums["col2"] - value**2, F.col("peers"))
    return _positive_z_score(signal, mean, mean_square - mean**2)


def _signal_l2_norm(prefix: str) -> Column:
    return F.round(
        F.sqrt(reduce(add, (F.col(f"{prefix}_{name}") ** 2 for name in SIGNALS))), 3
    )


def _main_signal() -> Column:
    def score_signal(name: str) -> Column:
        combined_z_score = F.zeroifnull(f"own_{name}") + F.zeroifnull(f"peer_{name}")
        return F.struct(
            F.round(combined_z_score, 6).alias("excess"), F.lit(name).alias("name")
        )

    top_signal = F.greatest(*map(score_signal, SIGNALS))
    return F.when(top_signal["excess"] > 0, top_signal["name"]).alias("main_signal")


def _with_daily_rank(scored: DataFrame) -> DataFrame:
    """Add a daily rank from counts of the few distinct rounded scores, to avoid sorting a day's origins in one task."""
    higher_score_count = F.sum("count").over(
        Window.partitionBy("day").orderBy(F.desc("score"))
    ) - F.col("count")
    ranks = (
        scored.groupBy("day", "score")
        .count()
        .select("day", "score", (higher_score_count + 1).alias("place"))
    )
    return skew_join(scored, ranks, ["day", "score"]).select(
        "day", "place", *scored.columns[1:]
    )
