"""Daily adoption reports: active origin coverage per tenant and domain popularity rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.times import utc_day
from dnsferry.operators.names import with_hosts
from dnsferry.operators.skew import repartition_by_entry_count
from dnsferry.storage.workspace import Workspace


def compute_coverage(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count active, newly active, lapsed and never active origins per tenant and delivery day.

    `tenants` is the result of `origin_tenants`. Origins are counted on their active days only. Inactive counts are
    derived from a running total of newly active origins, which avoids a cross join of origins and days.
    """
    lookups = logs.select(
        "origin_id", utc_day(F.col("batch_hour")).alias("delivery_day")
    )
    is_first_day = F.col("delivery_day") == F.min("delivery_day").over(
        Window.partitionBy("origin_id")
    )
    active_days = (
        lookups.distinct()
        .withColumn("is_first", is_first_day)
        .join(tenants, "origin_id")
    )
    activity = active_days.groupBy("tenant_id", "delivery_day").agg(
        F.count("*").alias("active"), F.count_if("is_first").alias("newly_active")
    )
    all_days = F.explode(
        lookups.select("delivery_day")
        .distinct()
        .agg(F.collect_list("delivery_day"))
        .scalar()
    )
    date_spine = (
        tenants.groupBy("tenant_id")
        .agg(F.count("*").alias("origins"))
        .withColumn("delivery_day", all_days)
    )
    ever_active = F.sum("newly_active").over(
        Window.partitionBy("tenant_id").orderBy("delivery_day")
    )
    return (
        date_spine.join(activity, ["tenant_id", "delivery_day"], "left")
        .fillna(0)
        .select(
            "*",
            (ever_active - F.col("active")).alias("lapsed"),
            (F.col("origins") - ever_active).alias("never_active"),
            (F.col("active") / F.col("origins")).alias("coverage"),
        )
    )


def rank_by_popularity(logs: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank hosts and parent domains by distinct clients per delivery day, and include the previous day's rank.

    A client is an (origin, client IP) pair.
    """
    names = _distinct_client_names(logs)
    ranked = _with_daily_ranks(
        names.groupBy("delivery_day", "name").agg(F.count("*").alias("clients")),
        workspace,
    )
    prev_ranks = ranked.select(F.date_add("delivery_day", 1), "name", "place")
    return ranked.join(
        prev_ranks.toDF("delivery_day", "name", "previous_place"),
        ["delivery_day", "name"],
        "left",
    )


def _distinct_client_names(logs: DataFrame) -> DataFrame:
    """Return one row per client, delivery day and domain name, deduplicated in partitions of bounded size.

    All hosts under a dotted name share a base domain, so one shuffle by base domain deduplicates all such names.
    Only top-level domains (TLDs) need a second shuffle.
    """
    key_columns = ["origin_id", "client_ip", "delivery_day"]
    row_count = logs.count()
    lookups = with_hosts(logs.filter(F.col("origin_id").isNotNull()))
    visits = lookups.withColumn("delivery_day", utc_day(F.col("batch_hour"))).select(
        *key_columns, "base_domain", "host"
    )
    visits = repartition_by_entry_count(visits, row_count, *key_columns, "base_domain")
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\."))))
    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("labels")
    )
    names = (
        visits.withColumn("labels", depth)
        .select(*key_columns, "base_domain", suffix.alias("name"))
        .distinct()
    )
    names = names.drop("base_domain")
    has_dot = F.col("name").contains(".")
    tlds = repartition_by_entry_count(
        names.filter(~has_dot), row_count, *names.columns
    ).distinct()
    return names.filter(has_dot).union(tlds)


def _with_daily_ranks(names: DataFrame, workspace: Workspace) -> DataFrame:
    """Rank each day's names using range partitions and cumulative offsets, to avoid a single-task sort."""
    order_by = [F.desc("clients"), F.asc("name")]
    partitioned = names.repartitionByRange("delivery_day", *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = workspace.save(partitioned, "ranges")
    offset = F.sum("count").over(
        Window.partitionBy("delivery_day").orderBy("range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("delivery_day", "range")
        .count()
        .withColumn("before", offset)
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("delivery_day", "range").orderBy(*order_by)
    )
    ranked = partitioned.join(offsets, ["delivery_day", "range"]).select(
        *names.columns, rank.alias("place")
    )
    return workspace.save(ranked, "places")
