"""Forecast each tenant's hourly log volume for cluster capacity planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsferry.functions.times import DAY, HOUR, utc_day, utc_hour_of_day

# Smoothing weights for the previous, current and next hour.
_NEIGHBOUR_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def compute_hourly_volume(logs: DataFrame, tenants: DataFrame) -> DataFrame:
    """Count lookups per (tenant_id, day, hour), based on delivery time."""
    origin_counts = (
        logs.groupBy("origin_id", "batch_hour").count().join(tenants, "origin_id")
    )
    batch_hour = F.col("batch_hour")
    by_hour = origin_counts.groupBy(
        "tenant_id",
        utc_day(batch_hour).alias("day"),
        utc_hour_of_day(batch_hour).alias("hour"),
    )
    return by_hour.agg(F.sum("count").alias("lookups"))


def get_comparable_days(days: Sequence[date], target_day: date) -> list[date]:
    """Return earlier days of the same type (weekday or weekend) as `target_day`, falling back to all earlier days."""
    earlier_days = sorted(day for day in days if day < target_day)
    same_type_days = [
        day
        for day in earlier_days
        if (day.weekday() >= 5) == (target_day.weekday() >= 5)
    ]
    return same_type_days or earlier_days


def forecast_day(
    volume: DataFrame, days: Sequence[date], target_day: date
) -> DataFrame:
    """Return the hourly `forecast` and `actual` (0 if missing) on `target_day` for each tenant with earlier lookups.

    `days` lists the days covered by the logs. Each hour's forecast is its median over comparable days, which is
    robust to one-off spikes, smoothed with the medians of adjacent hours to reduce noise for small tenants.
    """
    history_days = get_comparable_days(days, target_day)
    hour = F.col("hour")
    # There is at most one row per tenant, day and hour. A missing row means no lookups, so pad with zeros.
    observed = F.collect_list("lookups")
    counts = F.concat(
        F.array_repeat(F.lit(0), len(history_days) - F.size(observed)),
        F.array_sort(observed),
    )
    median = (
        F.get(counts, (len(history_days) - 1) // 2)
        + F.get(counts, len(history_days) // 2)
    ) / 2
    medians = (
        volume.filter(F.col("day").isin(history_days))
        .groupBy("tenant_id", "hour")
        .agg(median.alias("median"))
    )

    contributions = [
        F.struct(
            F.pmod(hour + offset, F.lit(24)).alias("hour"),
            (F.col("median") * weight).alias("forecast"),
        )
        for offset, weight in _NEIGHBOUR_WEIGHTS.items()
    ]
    known_tenants = (
        volume.filter(F.col("day") < target_day).select("tenant_id").distinct()
    )
    tenant_hours = known_tenants.select(
        "tenant_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    forecasts = medians.select("tenant_id", F.inline(F.array(*contributions))).groupBy(
        "tenant_id", "hour"
    )
    return (
        tenant_hours.join(
            forecasts.agg(F.sum("forecast").alias("forecast")),
            ["tenant_id", "hour"],
            "left",
        )
        .join(volume.filter(F.col("day") == target_day), ["tenant_id", "hour"], "left")
        .select(
            "tenant_id",
            F.timestamp_seconds(
                F.unix_date(F.lit(target_day)).cast("bigint") * DAY + hour * HOUR
            ).alias("hour_start"),
            F.coalesce("lookups", F.lit(0)).alias("actual"),
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )
