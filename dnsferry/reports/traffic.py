"""Tenant traffic and usage reports.

`tenants` is the result of `origin_tenants`, and `devices` is the result of `map_origins_to_devices`. Logs are
pre-aggregated by origin before joining to either, so raw log rows are never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsferry.functions.lines import format_delivery_line
from dnsferry.functions.times import (
    HOUR,
    MICROS,
    micros_between,
    time_bucket,
    utc_hour_start,
)
from dnsferry.functions.verdicts import is_blocked
from dnsferry.operators.metrics import SCOPE_ALL
from dnsferry.operators.names import with_hosts
from dnsferry.operators.routing import ROUTE_COLUMNS


def aggregate_usage_by_scope(outcomes: DataFrame) -> DataFrame:
    """Roll up delivered volume at device, tenant and service level."""
    by_domain = (
        outcomes.filter(F.col("reason").isNull())
        .groupBy(*ROUTE_COLUMNS, "org_key", "domain")
        .agg(
            F.count("*").alias("rows"),
            F.sum("event_count").alias("events"),
            F.sum(F.octet_length(format_delivery_line())).alias("bytes"),
        )
    )
    totals = by_domain.rollup(*ROUTE_COLUMNS).agg(
        F.count_distinct("org_key").alias("orgs"),
        F.count_distinct("domain").alias("domains"),
        F.sum("rows").alias("delivered_rows"),
        F.sum("events").alias("event_count"),
        F.sum("bytes").alias("text_bytes"),
        (F.sum("events") / F.sum("rows")).alias("collapse_ratio"),
    )
    tenant = F.col("tenant_id")
    device = F.col("device_id")
    scope = (
        F.when(tenant.isNull(), SCOPE_ALL)
        .when(device.isNull(), "tenant")
        .otherwise("device")
    )
    return totals.select(scope.alias("scope"), "*").fillna(
        SCOPE_ALL, list(ROUTE_COLUMNS)
    )


def find_inactivity_gaps(
    logs: DataFrame, devices: DataFrame, threshold_seconds: int = 6 * HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` in which a device received no lookups.

    No such gap fits inside a time bucket of that width, so only the first and last lookup of each bucket
    matter. The rows sorted per device are bounded by the time range rather than by traffic volume.
    """
    timestamped = logs.filter(F.col("ts").isNotNull())
    buckets = (
        timestamped.groupBy(
            "origin_id", time_bucket(F.col("ts"), threshold_seconds).alias("slot")
        )
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .join(devices, "origin_id")
        .groupBy(*ROUTE_COLUMNS, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("silent_from"))
        .withColumn(
            "next",
            F.lead("first").over(Window.partitionBy(*ROUTE_COLUMNS).orderBy("slot")),
        )
        .withColumn(
            "silent_until", F.coalesce("next", timestamped.agg(F.max("ts")).scalar())
        )
    )
    gap_micros = micros_between(F.col("silent_from"), F.col("silent_until"))
    return buckets.filter(gap_micros > threshold_seconds * MICROS).select(
        *ROUTE_COLUMNS,
        "silent_from",
        "silent_until",
        F.call_function("div", gap_micros, F.lit(MICROS)).alias("silent_seconds"),
        F.col("next").isNull().alias("ongoing"),
    )


def aggregate_hourly_traffic(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count lookups, blocked lookups and active origins per tenant and event-time hour."""
    timestamped = logs.filter(F.col("ts").isNotNull())
    by_origin = timestamped.groupBy(
        "origin_id", utc_hour_start(F.col("ts")).alias("hour_start")
    ).agg(*_count_aggregates())
    by_tenant_hour = by_origin.join(tenants, "origin_id").groupBy(
        "tenant_id", "hour_start"
    )
    totals = by_tenant_hour.agg(*_sum_aggregates(), F.count("*").alias("origins"))
    return totals.withColumn(
        "blocked_share", F.col("blocked_lookups") / F.col("lookups")
    )


def detect_spikes(
    hourly: DataFrame, factor: int = 5, min_lookups: int = 30, lookback_hours: int = 24
) -> DataFrame:
    """Find hours in the output of `aggregate_hourly_traffic` that exceed `factor` times the trailing mean.

    A tenant is evaluated only once it has `lookback_hours` of history. Hours without lookups count as 0.
    """
    hour = time_bucket(F.col("hour_start"), HOUR)
    lookups = F.col("lookups")
    prior_total = F.col("prior_lookups")
    window = Window.partitionBy("tenant_id").orderBy(hour)
    with_baseline = hourly.select(
        "tenant_id",
        "hour_start",
        "lookups",
        F.coalesce(
            F.sum(lookups).over(window.rangeBetween(-lookback_hours, -1)), F.lit(0)
        ).alias("prior_lookups"),
        (hour - F.min(hour).over(window) >= lookback_hours).alias("has_history"),
    )
    is_spike = (
        F.col("has_history")
        & (lookups >= min_lookups)
        & (lookback_hours * lookups > factor * prior_total)
    )
    return (
        with_baseline.filter(is_spike)
        .drop("has_history")
        .withColumn("ratio", F.try_divide(lookback_hours * lookups, prior_total))
    )


def get_top_domains(logs: DataFrame, tenants: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tenant's most queried base domains, with counts of blocked lookups, origins and hosts."""
    by_host = (
        with_hosts(logs)
        .groupBy("origin_id", "host", "base_domain")
        .agg(*_count_aggregates())
    )
    domains = (
        by_host.join(tenants, "origin_id")
        .groupBy("tenant_id", "base_domain")
        .agg(
            *_sum_aggregates(),
            F.count_distinct("origin_id").alias("origins"),
            F.count_distinct("host").alias("hosts"),
        )
    )
    return get_top_n_per_group(
        domains, ["tenant_id"], [F.desc("lookups"), F.asc("base_domain")], top_n
    )


def get_top_blocked_labels(outcomes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the labels with the most blocked events in each device's delivery, each with its most blocked domain."""
    blocked_domain = F.when(F.col("blocked") == 1, F.col("domain")).alias(
        "blocked_domain"
    )
    delivered = outcomes.filter(F.col("reason").isNull())
    by_domain = delivered.groupBy(*ROUTE_COLUMNS, "label", blocked_domain).agg(
        F.sum("event_count").alias("events")
    )
    has_blocked_domain = F.col("blocked_domain").isNotNull()
    most_blocked = F.min(
        F.when(has_blocked_domain, F.struct(-F.col("events"), "blocked_domain"))
    )
    by_label = by_domain.groupBy(*ROUTE_COLUMNS, "label").agg(
        F.sum("events").alias("event_count"),
        F.sum(F.when(has_blocked_domain, F.col("events"))).alias("blocked_events"),
        most_blocked["blocked_domain"].alias("top_domain"),
    )
    blocked_labels = by_label.filter(F.col("blocked_events") > 0)
    return get_top_n_per_group(
        blocked_labels, ROUTE_COLUMNS, [F.desc("blocked_events"), F.asc("label")], top_n
    )


def aggregate_category_traffic(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Aggregate traffic by tenant and category. A lookup counts once per category, or under null if it has none."""
    exploded_category = F.posexplode_outer(
        F.array_distinct(F.array_compact("categories"))
    ).alias("at", "category")
    # Count each lookup only under its first category to get the tenant's total without a second pass.
    is_first_category = F.coalesce("at", F.lit(0)) == 0
    by_origin = logs.select("*", exploded_category).groupBy("origin_id", "category")
    categories = (
        by_origin.agg(*_count_aggregates(), F.count_if(is_first_category).alias("once"))
        .join(tenants, "origin_id")
        .groupBy("tenant_id", "category")
        .agg(
            *_sum_aggregates(),
            F.count("*").alias("origins"),
            F.sum("once").alias("once"),
        )
    )
    tenant_total = F.sum("once").over(Window.partitionBy("tenant_id"))
    return categories.withColumn("traffic_share", F.col("lookups") / tenant_total).drop(
        "once"
    )


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the top N rows per group, ranked in `place`. Spark applies the limit per partition before the shuffle."""
    rank = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .alias("place")
    )
    other_columns = [name for name in df.columns if name not in group_by]
    return df.select(*group_by, rank, *other_columns).filter(F.col("place") <= top_n)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("lookups"),
        F.count_if(is_blocked()).alias("blocked_lookups"),
    ]


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("lookups", "blocked_lookups")]
