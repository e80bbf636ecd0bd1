"""Patterns in the logs that point to infections, data leaks and fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.times import MICROS, micros_between
from dnsferry.functions.verdicts import THREAT_HANDLINGS, is_threat, lookup_verdict
from dnsferry.operators.names import with_hosts
from dnsferry.storage.workspace import Workspace

TXT_RECORD = 16


def find_exposures(logs: DataFrame, workspace: Workspace) -> DataFrame:
    """The origins that got through to a host before it was first flagged as harmful.

    The flagged hosts are stored first. With their size known, the logs are shuffled only if it is large.
    """
    timed = logs.filter(F.col("ts").isNotNull())
    threats = with_hosts(timed.filter(F.col("handling").isin(*THREAT_HANDLINGS)))
    flagged = workspace.save(
        threats.groupBy("host").agg(F.min("ts").alias("flagged_ts")), "flagged"
    )
    passes = with_hosts(
        timed.filter(F.col("origin_id").isNotNull() & (lookup_verdict() == 0))
    )
    early = passes.join(flagged, "host").filter(F.col("ts") < F.col("flagged_ts"))
    return early.groupBy("origin_id", "host", "flagged_ts").agg(
        F.count("*").alias("exposures"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def detect_beaconing(
    logs: DataFrame, min_gaps: int = 10, min_period_seconds: int = 30
) -> DataFrame:
    """The origins that ask for a host on a timer: four fifths of the gaps lie within a tenth of the median gap.

    Time is cut into slots as long as the shortest gap that can be steady. Gaps inside a slot are too short to
    be steady or to be the period, so only their number matters. What gets sorted for an origin and a host is
    thus one row per slot, however many lookups there are, and the result is still exact.
    """
    min_period = min_period_seconds * MICROS
    slot = F.floor(F.unix_micros("ts") / (min_period * 9 // 10)).alias("slot")
    lookups = with_hosts(
        logs.filter(F.col("origin_id").isNotNull() & F.col("ts").isNotNull())
    )
    slots = lookups.groupBy("origin_id", "host", slot).agg(
        F.count_distinct("ts").alias("times"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )

    pair = Window.partitionBy("origin_id", "host")
    gap = F.col("gap")
    gaps = F.col("gaps")
    period = F.col("period")
    is_median = (
        F.row_number().over(pair.orderBy(gap.desc_nulls_last()))
        == F.floor(gaps / 2) + 1
    )
    timers = (
        slots.withColumn("gaps", F.sum("times").over(pair) - 1)
        .filter(gaps >= min_gaps)
        .withColumn(
            "gap",
            micros_between(F.lag("last").over(pair.orderBy("slot")), F.col("first")),
        )
        .withColumn("is_median", is_median)
        .withColumn("period", F.max(F.when(F.col("is_median"), gap)).over(pair))
        .filter(period >= min_period)
        .groupBy("origin_id", "host", "gaps")
        .agg(
            F.count_if(10 * F.abs(gap - period) <= period).alias("steady_gaps"),
            (F.max(period) / MICROS).alias("period_seconds"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
    )
    return timers.filter(5 * F.col("steady_gaps") >= 4 * gaps)


def detect_dns_tunnels(
    logs: DataFrame, min_hosts: int = 20, min_mean_payload: int = 30
) -> DataFrame:
    """The origins that send many long, distinct names to one base domain, as data leaving through DNS does."""
    lookups = with_hosts(logs.filter(F.col("origin_id").isNotNull()))
    hosts = lookups.groupBy("origin_id", "base_domain", "host").agg(
        F.count("*").alias("lookups"),
        F.count_if(F.col("qtype") == TXT_RECORD).alias("txt_lookups"),
    )
    domains = hosts.groupBy("origin_id", "base_domain").agg(
        F.count("*").alias("hosts"),
        F.sum(F.length("host") - F.length("base_domain")).alias("payload_chars"),
        F.sum("lookups").alias("lookups"),
        F.sum("txt_lookups").alias("txt_lookups"),
    )
    return domains.filter(
        (F.col("hosts") >= min_hosts)
        & (F.col("payload_chars") >= min_mean_payload * F.col("hosts"))
    )


def find_lookalike_domains(
    logs: DataFrame, workspace: Workspace, popular_count: int = 100
) -> DataFrame:
    """The base domains that are one inserted, deleted or replaced character away from a popular one.

    One edit leaves the first or the last half of a name intact. Domains are matched on their length and on
    either half, and only those matches are compared. The popular side is bounded by `popular_count`.
    """
    visits = with_hosts(logs).groupBy("base_domain", "origin_id")
    totals = visits.agg(
        F.count_if(is_threat(F.col("handling"))).alias("threats")
    ).groupBy("base_domain")
    domains = workspace.save(
        totals.agg(
            F.count("origin_id").alias("origins"),
            F.sum("threats").alias("threat_lookups"),
        ),
        "domains",
    )
    name = F.col("base_domain")
    target = F.col("popular_domain")
    size = F.col("size")
    leaders = domains.orderBy(F.desc("origins"), name).limit(popular_count)
    popular = leaders.select(
        name.alias("popular_domain"), F.col("origins").alias("popular_origins")
    )

    near_sizes = F.explode(F.sequence(F.length(target) - 1, F.length(target) + 1))
    targets = popular.withColumn("size", near_sizes).select(
        "*", _blocking_keys(target, size)
    )
    suspects = domains.withColumn("size", F.length(name)).select(
        "*", _blocking_keys(name, size)
    )
    return (
        suspects.join(F.broadcast(targets), ["size", "side", "half"])
        .filter(F.levenshtein(name, target, 1) == 1)
        .join(
            F.broadcast(popular.select(target.alias("base_domain"))),
            "base_domain",
            "left_anti",
        )
        .select(
            "base_domain",
            "popular_domain",
            "origins",
            "popular_origins",
            "threat_lookups",
        )
        .distinct()
    )


def _blocking_keys(name: Column, edited_size: Column) -> Column:
    """Two ends of a name, short enough that an edit which results in `edited_size` can't touch both."""
    width = F.floor((edited_size - 1) / 2).cast("int")
    return F.posexplode(F.array(F.left(name, width), F.right(name, width))).alias(
        "side", "half"
    )
